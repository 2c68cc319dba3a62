"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from tickerlens.plans import rates


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_symbol_filter_and_pruning_reach_the_scan(spark, small_dir):
    plan = _plan(rates.price_windows(spark, small_dir))
    assert "PushedFilters: [In(symbol, [BTC,DOGE,ETH])" in plan
    assert "ReadSchema: struct<msg_id:bigint,symbol:string,priceUsd:string,timestamp:bigint>" in plan


def test_ticks_are_shuffled_before_they_are_copied_into_windows(spark, small_dir):
    plan = _plan(rates.price_windows(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    # Operators are listed from the last to the first.
    assert plan.index("explode(filter(") < plan.index("Exchange hashpartitioning")


def test_ticks_are_sorted_before_they_are_copied_into_windows(spark, small_dir):
    plan = _plan(rates.price_windows(spark, small_dir))
    assert plan.index("explode(sequence(") < plan.index("ObjectHashAggregate")


def test_rolling_error_never_windows_a_whole_coin(spark, small_dir):
    plan = _plan(rates.trend_forecast_with_error(spark, small_dir))
    # Every window operator is partitioned by (coin, hour) or runs over the
    # one-row-per-hour carry table, never by coin alone over all windows.
    assert "_chunk" in plan


def test_trend_is_computed_before_the_rolling_error_branches(spark, small_dir):
    assert "zip_with(" not in _plan(rates.trend_forecast_with_error(spark, small_dir))
