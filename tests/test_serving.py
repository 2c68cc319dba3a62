"""The forecast serving table and the dashboards, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tickerlens.operators.dashboard import history_view, latest_per_symbol
from tickerlens.operators.feeds import normalize_digest, validate_feed_responses
from tickerlens.operators.serving import apply_retention, merge_latest, rolling_errors
from tickerlens.sources.schemas import TABLES

T0 = dt.datetime(2025, 2, 1)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _batches(spark, rows):
    schema = TABLES["forecast_batches"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _forecast(end, coin="BTC", batch=1, written=0, **more):
    return {"start_window": at(end - 110), "end_window": at(end), "currency": coin, "batch_id": batch, "written_at": at(written), **more}


def test_a_later_batch_replaces_the_whole_row(spark):
    rows = [
        _forecast(0, batch=1, written=50, prediction_lr=1.0, prediction_arf=1.0),
        _forecast(0, batch=2, written=10, prediction_lr=2.0),  # later batch, earlier clock; its missing value counts
        _forecast(0, "ETH", batch=3, written=10, prediction_lr=3.0),
        _forecast(0, "ETH", batch=3, written=20, prediction_lr=4.0),  # the same batch, run again
        _forecast(10, batch=1, prediction_lr=5.0),
    ]
    got = {(r.currency, r.end_window): (r.prediction_lr, r.prediction_arf) for r in merge_latest(_batches(spark, rows)).collect()}
    assert got == {("BTC", at(0)): (2.0, None), ("ETH", at(0)): (4.0, None), ("BTC", at(10)): (5.0, None)}


def test_rows_expire_exactly_at_their_age(spark):
    rows = [_forecast(n, written=w) for n, w in enumerate((-61, -60, -59.999999, 0, 5))]
    left = apply_retention(merge_latest(_batches(spark, rows)), T0, ttl_seconds=60)
    assert sorted(r.end_window for r in left.collect()) == [at(2), at(3), at(4)]


@pytest.mark.parametrize("n", [1, 3])
def test_rolling_errors_match_a_plain_loop(spark, n):
    rows = []
    for coin in ("BTC", "ETH"):
        for i in range(12):
            guess = None if i % 4 == 1 else float(i % 5)
            rows.append(_forecast(i * 1500, coin, real_previous_value=10.0, prediction_previous_value_lr=guess, prediction_previous_value_arf=9.0))

    def plain(coin, end, column):
        own = sorted((r for r in rows if r["currency"] == coin and r["end_window"] <= end), key=lambda r: r["end_window"])[-n:]
        errors = [(r["real_previous_value"] - r[column]) ** 2 for r in own if r[column] is not None]
        return math.sqrt(sum(errors) / len(errors)) if errors else None

    got = rolling_errors(merge_latest(_batches(spark, rows)), n).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.rmse_lr == pytest.approx(plain(r.currency, r.end_window, "prediction_previous_value_lr"))
        assert r.rmse_arf == pytest.approx(1.0)


def _ticks(spark, rows):
    return spark.createDataFrame(rows, "symbol string, msg_id long, ts timestamp, price double")


def test_newest_price_forecast_and_score(spark):
    ticks = _ticks(spark, [("BTC", 1, at(5), 1.0), ("BTC", 3, at(5), 3.0), ("BTC", 9, at(4), 9.0), ("XRP", 1, at(5), 7.0)])
    serving = merge_latest(_batches(spark, [_forecast(10, prediction_lr=1.0), _forecast(20, prediction_lr=2.0), _forecast(30, "ETH")]))
    index = spark.createDataFrame([(at(0), 0.1), (at(120), 0.2)], "window_start timestamp, avg_sentiment double")
    got = sorted(tuple(r) for r in latest_per_symbol(ticks, serving, index).collect())
    assert got == [("BTC", 3.0, at(20), 2.0, None, 0.2), ("DOGE", None, None, None, None, 0.2), ("ETH", None, at(30), None, None, 0.2)]
    assert latest_per_symbol(ticks.limit(0), serving.limit(0), index.limit(0)).count() == 3


def test_hours_with_only_prices_or_only_articles(spark):
    ticks = _ticks(spark, [("BTC", 1, at(0), 1.0), ("BTC", 2, at(3599), 3.0), ("BTC", 3, at(3600), 5.0)])
    millis = lambda seconds: int((at(seconds) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    articles = [("Bitcoin and Ethereum", millis(10)), ("Bitcoin", millis(20)), ("Bitcoin", None), (None, millis(10)), ("Dogecoin", millis(7200))]
    news = spark.createDataFrame(articles, "content string, timestamp long")
    got = {(r.symbol, r.hour_start): (r.mean_price, r.tick_count, r.article_count) for r in history_view(ticks, news).collect()}
    assert got == {
        ("BTC", at(0)): (2.0, 2, 2),
        ("BTC", at(3600)): (5.0, 1, 0),
        ("ETH", at(0)): (None, 0, 1),
        ("DOGE", at(7200)): (None, 0, 1),
    }


def test_digest_items_get_the_text_of_their_page(spark):
    # Made-up provider items for the test.
    items = [{"url": "u1", "title": "one", "published_on": 100}, {"url": "u2", "title": None, "published_on": 200},
             {"url": None, "published_on": 300}, {"url": "u1", "published_on": None}, {"url": "u1", "title": "old", "published_on": 50}]
    responses = spark.createDataFrame(
        [(1, "digest", 200, json.dumps({"Data": items})), (2, "digest", 200, '{"Data": ['), (3, "digest", 429, json.dumps({"Data": items}))],
        "response_id long, provider string, http_status int, body string",
    )
    pages = spark.createDataFrame([("u1", "page text"), ("u9", "unused")], "url string, content string")
    rows = normalize_digest(validate_feed_responses(responses), pages, after_seconds=50)
    got = sorted(map(tuple, rows.select("response_id", "url", "title", F.unix_seconds("timestamp"), "content").collect()))
    assert got == [(1, "u1", "one", 100, "page text"), (1, "u2", None, 200, "")]
