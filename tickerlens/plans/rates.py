"""Jobs over the raw price messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import profile as P
from tickerlens.operators import rates as R
from tickerlens.operators import windows as W
from tickerlens.session import materialize, use_utc
from tickerlens.sources import tables


def curated_rates(spark: SparkSession, root: str) -> DataFrame:
    """The curated rates table for BTC, ETH and DOGE, computed from the archive."""
    use_utc(spark)
    return R.curate_rates(tables.rate_ticks(spark, root))


def validated_rate_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Status of every price message (ok, duplicate or the problem found)."""
    use_utc(spark)
    return R.validate_rate_ticks(tables.rate_ticks(spark, root)).select("msg_id", "status")


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rates snapshots split into one row per asset."""
    use_utc(spark)
    return R.split_snapshot(tables.rate_polls(spark, root))


def crypto_rates_after_cutoff(spark: SparkSession, root: str, cutoff_ms: int = 1701500000000) -> DataFrame:
    """Crypto price rows after a cutoff with their UTC hour label."""
    use_utc(spark)
    return R.crypto_rates_after_cutoff(tables.rate_ticks(spark, root), cutoff_ms)


def price_series(spark: SparkSession, root: str) -> DataFrame:
    """Each coin's prices in time order.

    The numbering reads its input twice (chunk counts, then rows), so the
    followed coins' usable crypto ticks are written once first instead of
    scanning the raw table twice.
    """
    use_utc(spark)
    ticks = R.filter_asset_type(tables.rate_ticks(spark, root), "crypto")
    return R.number_ticks(materialize(R.usable_ticks(ticks), "price-series-ticks"))


def late_arrivals(spark: SparkSession, root: str, delay_seconds: float = 15.0) -> DataFrame:
    """Price messages later than the forecast stream's watermark delay."""
    use_utc(spark)
    return R.late_arrivals(tables.rate_ticks(spark, root), delay_seconds)


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Distinct symbols among crypto price rows."""
    return R.distinct_symbols(tables.rate_ticks(spark, root))


def distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct symbols and poll times among crypto price rows."""
    return R.distinct_counts(tables.rate_ticks(spark, root))


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct symbols and poll times of crypto rows, estimated in one pass with theta sketches.

    Counts up to the sketch size (16,384) are exact; larger ones have a
    relative standard deviation below one percent.  NULL counts once.
    """
    crypto = R.filter_asset_type(tables.rate_ticks(spark, root), "crypto")
    # A letter in front keeps NULL and empty text, which sketches skip.
    value = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null"))
    count = lambda c: F.theta_sketch_estimate(F.theta_sketch_agg(value(c), 14)).cast("bigint")
    return crypto.agg(count("symbol").alias("symbol_count"), count("timestamp").alias("timestamp_count"))


def price_windows(spark: SparkSession, root: str) -> DataFrame:
    """Prices per coin and 110 s window sliding by 10 s, by poll time."""
    use_utc(spark)
    return W.price_windows(R.usable_ticks(tables.rate_ticks(spark, root)))


def price_windows_by_arrival(spark: SparkSession, root: str) -> DataFrame:
    """The same windows built on broker arrival time."""
    use_utc(spark)
    return W.price_windows(R.usable_ticks(tables.rate_ticks(spark, root), time_col="arrived_at"))


def trend_forecast_with_error(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and window: next price by linear trend and its rolling error."""
    use_utc(spark)
    return W.trend_forecast_with_error(price_windows(spark, root))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Padded lag features, target and next-step features per window."""
    use_utc(spark)
    return W.lag_features(price_windows(spark, root))


def rates_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the crypto price rows."""
    return P.null_profile(R.filter_asset_type(tables.rate_ticks(spark, root), "crypto"))
