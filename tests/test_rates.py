"""Price message validation and curation on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import math

from tickerlens.operators.rates import curate_rates, split_snapshot, validate_rate_ticks
from tickerlens.sources.schemas import RATE_POLLS, RATE_TICKS

T0 = dt.datetime(2025, 2, 1)


def _ticks(spark, rows):
    full = [
        (i + 1, T0 + dt.timedelta(seconds=i), r.get("id", "bitcoin"), r.get("symbol", "BTC"), None, "crypto", None, None, r.get("price", "1.0"), r.get("ts", 1738368000000))
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, RATE_TICKS)


def test_validation_order_and_duplicates(spark):
    df = _ticks(
        spark,
        [
            {"ts": None, "symbol": None, "price": None},  # missing timestamp wins
            {"symbol": " \t"},  # blank symbol
            {"price": "NaN"},
            {"price": "1,234.50"},
            {"price": "2e3", "id": None},  # first of a NULL-keyed pair
            {"price": "2e3", "id": None},  # same payload, NULL equals NULL
            {"price": "2e3", "id": None, "symbol": "btc"},  # differs in symbol
        ],
    )
    got = {r.msg_id: r.status for r in validate_rate_ticks(df).collect()}
    assert got == {1: "missing_timestamp", 2: "missing_symbol", 3: "bad_price", 4: "bad_price", 5: "ok", 6: "duplicate", 7: "ok"}


def test_curation_keeps_copies_and_never_invents_times(spark):
    df = _ticks(
        spark,
        [
            {"price": "NaN"},
            {"price": "n/a"},
            {"price": "1.5e2", "ts": None},
            {"symbol": " BTC "},
            {"symbol": "ETH", "price": "3000", "ts": 1704067200123},
            {"symbol": "ETH", "price": "3000", "ts": 1704067200123},
        ],
    )
    rows = curate_rates(df).collect()
    assert len(rows) == 5
    assert math.isnan(rows[0].rateusd) and rows[1].rateusd is None
    assert rows[2].rateusd == 150.0 and rows[2].time_stamp is None
    assert rows[3].time_stamp == rows[4].time_stamp == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)


def test_snapshot_positions_skip_null_elements(spark):
    polls = spark.createDataFrame(
        [
            (1, 1738368000000, [("bitcoin", "BTC", None, "crypto", "1.5"), None, ("euro", "EUR", None, "fiat", "x")]),
            (2, None, []),
        ],
        RATE_POLLS,
    )
    got = [(r.poll_id, r.position, r.symbol, r.rate_usd) for r in split_snapshot(polls).orderBy("position").collect()]
    assert got == [(1, 1, "BTC", 1.5), (1, 3, "EUR", None)]


def test_estimated_counts_are_within_tolerance(spark, medium_dir):
    from tickerlens.plans import rates

    exact = rates.distinct_counts(spark, medium_dir).first()
    est = rates.approx_distinct_counts(spark, medium_dir).first()
    for c in ("symbol_count", "timestamp_count"):
        tol = 0 if exact[c] < 100 else round(0.05 * exact[c])
        assert abs(est[c] - exact[c]) <= tol


def test_time_range_is_strict_after_and_inclusive_until(spark):
    from tickerlens.operators.rates import derive_scaled, filter_time_range

    df = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, None)], "id int, t long")
    assert [r.id for r in filter_time_range(df, "t", after=10).collect()] == [2, 3]
    assert [r.id for r in filter_time_range(df, "t", after=10, until=20).collect()] == [2]
    assert [r.x for r in derive_scaled(df, "t", 2.0, "x").collect()] == [20.0, 40.0, 60.0, None]
