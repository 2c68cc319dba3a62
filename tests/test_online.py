"""Online learners: equal a sequential replay, ignore chunking, never look ahead."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from tickerlens.operators.forest import Forest, online_forest
from tickerlens.operators.online import prequential_least_squares

T0 = dt.datetime(2025, 2, 1)


def _lags(spark, n=120, coins=("BTC", "ETH"), seed=1, shift_at=None):
    rnd = random.Random(seed)
    rows = []
    for c_i, coin in enumerate(coins):
        level = 100.0 * (c_i + 1)
        series = []
        for t in range(n + 10):
            level += rnd.gauss(0.05, 1.0)
            if shift_at is not None and t == shift_at:
                level += 50.0
            series.append(level)
        for t in range(n):
            w = series[t: t + 11]
            rows.append((T0 + dt.timedelta(seconds=10 * t * 37), coin, w[:9], w[9], w[1:10]))
    return spark.createDataFrame(
        rows, "end_window timestamp, currency string, train_features array<double>, target double, next_features array<double>"
    )


def _replay_least_squares(rows, ridge=100.0):
    out = {}
    by = {}
    for r in rows:
        by.setdefault(r.currency, []).append(r)
    for coin, items in by.items():
        items.sort(key=lambda r: r.end_window)
        zs, ds = [], []
        for r in items:
            x, nx = np.array(r.train_features), np.array(r.next_features)

            def predict(feat):
                base = feat[-1]
                if not zs:
                    return base
                z = np.array(zs)
                a = z.T @ z
                a = a + (ridge * np.trace(a) / (a.shape[0] * len(zs)) + 1e-12) * np.eye(a.shape[0])
                theta = np.linalg.solve(a, z.T @ np.array(ds))
                return base + np.append(feat[:8] - base, 1.0) @ theta

            prev = predict(x)
            zs.append(np.append(x[:8] - x[-1], 1.0))
            ds.append(r.target - x[-1])
            out[(coin, r.end_window)] = (prev, predict(nx))
    return out


def test_least_squares_equals_sequential_replay(spark):
    lags = _lags(spark)
    want = _replay_least_squares(lags.collect())
    got = prequential_least_squares(lags, chunk_seconds=600).collect()
    assert len(got) == len(want)
    for r in got:
        prev, nxt = want[(r.currency, r.end_window)]
        assert r.prediction_previous_value == pytest.approx(prev, rel=1e-6, abs=1e-6)
        assert r.prediction == pytest.approx(nxt, rel=1e-6, abs=1e-6)


def _as_map(df):
    return {(r.currency, r.end_window): (r.prediction_previous_value, r.prediction) for r in df.collect()}


def test_forest_is_the_same_however_rows_are_spread(spark):
    lags = _lags(spark, n=150)
    a = _as_map(online_forest(lags, trees=8))
    assert _as_map(online_forest(lags.repartition(7), trees=8)) == a
    assert _as_map(online_forest(lags.where("currency = 'BTC'"), trees=8)).items() <= a.items()
    assert online_forest(lags.limit(0)).count() == 0


def test_forest_never_looks_ahead(spark):
    from pyspark.sql import functions as F

    lags = _lags(spark, n=80)
    cut = T0 + dt.timedelta(seconds=10 * 50 * 37)
    changed = lags.withColumn("target", F.when(F.col("end_window") > cut, F.col("target") * 3).otherwise(F.col("target")))
    a, b = _as_map(online_forest(lags, trees=6)), _as_map(online_forest(changed, trees=6))
    assert all(b[k] == v for k, v in a.items() if k[1] <= cut)
    assert any(b[k] != v for k, v in a.items() if k[1] > cut)


def _errors(forest, x, changes):
    return np.abs([forest.step(a, c, a)[0] - c for a, c in zip(x, changes)])


def test_forest_learns_a_rule_and_learns_its_reverse_after_drift():
    pick = np.random.default_rng(3)
    x = pick.normal(size=(3000, 8))
    changes = np.where(x[:, 2] > 0, 5.0, -5.0) + pick.normal(size=3000)
    changes[1500:] *= -1
    forest = Forest(8, trees=20)
    errors = _errors(forest, x, changes)
    naive = np.abs(changes)
    assert errors[1000:1500].mean() < 0.4 * naive[1000:1500].mean()
    assert errors[2500:].mean() < 0.4 * naive[2500:].mean()


def test_forest_repeats_the_last_price_when_changes_are_chance():
    pick = np.random.default_rng(4)
    x, changes = pick.normal(size=(1500, 8)), pick.normal(size=1500)
    assert np.median(_errors(Forest(8), x, changes)) < 1.03 * np.median(np.abs(changes))


def test_forest_goes_on_from_its_stored_state_and_takes_missing_inputs():
    pick = np.random.default_rng(5)
    x, changes = pick.normal(size=(300, 3)), pick.normal(size=300)
    x[::3, 2] = np.nan
    whole, first = Forest(3, trees=5), Forest(3, trees=5)
    want = [whole.step(a, c, a) for a, c in zip(x, changes)]
    got = [first.step(a, c, a) for a, c in zip(x[:150], changes)]
    second = Forest.load(first.dump())
    assert got + [second.step(a, c, a) for a, c in zip(x[150:], changes[150:])] == want
    assert np.isfinite(want).all()


def test_streaming_learner_equals_batch_and_resumes(spark, scratch):
    from pyspark.sql import functions as F

    from tickerlens.streaming.jobs import run_prequential

    lags = _lags(spark, n=60)
    cut = T0 + dt.timedelta(seconds=10 * 30 * 37)
    # Each round lands as one time-ordered file, as the windows stream emits them.
    lags.where(F.col("end_window") <= cut).coalesce(1).sortWithinPartitions("end_window").write.parquet(f"{scratch}/lags/part=1")
    run_prequential(spark, f"{scratch}/lags", f"{scratch}/out", f"{scratch}/ck")
    lags.where(F.col("end_window") > cut).coalesce(1).sortWithinPartitions("end_window").write.parquet(f"{scratch}/lags/part=2")
    run_prequential(spark, f"{scratch}/lags", f"{scratch}/out", f"{scratch}/ck")
    got = _as_map(spark.read.parquet(f"{scratch}/out"))
    want = _as_map(prequential_least_squares(lags))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6, abs=1e-6)


def test_news_aware_forecasts_match_their_definition(spark):
    from tickerlens.plans.forecast import news_aware

    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    pick = random.Random(6)
    prices = [100 + pick.gauss(0, 1) for _ in range(80)]
    windows = [(at(10 * t), at(10 * t + 110), c, prices[max(t - 10, 0) : t + 1]) for t in range(70) for c in ("BTC", "ETH")]
    scores = [(at(120), 0.5), (at(240), None), (at(360), 0.9), (at(650), 0.1)]
    make = lambda w, s: news_aware(
        spark.createDataFrame(w, "window_start timestamp, window_end timestamp, symbol string, prices array<double>"),
        spark.createDataFrame(s, "window_end timestamp, avg_sentiment double"),
    )
    rows = sorted(make(windows, scores).collect(), key=lambda r: r.end_window)
    assert len(rows) == 70
    for side in ("", "_no_news"):
        held = []
        for t, r in enumerate(rows):
            tested = r[f"prediction_previous_value{side}"]
            assert (tested is None) == (t == 0) and r[f"prediction{side}"] is not None
            held = [*held, None if tested is None else (tested - prices[t]) ** 2][-10:]
            known = [e for e in held if e is not None]
            assert r[f"rolling_rmse{side}"] == (pytest.approx(math.sqrt(sum(known) / len(known))) if known else None)
    for t, r in enumerate(rows):
        closed = [s for end, s in scores if s is not None and end <= at(10 * t)]
        assert r.news_sentiment == (closed[-1] if closed else None) and r.real_previous_value == prices[t]
    earlier = sorted(make([w for w in windows if w[0] < at(400)], scores[:3]).collect(), key=lambda r: r.end_window)
    assert earlier == rows[:40]
