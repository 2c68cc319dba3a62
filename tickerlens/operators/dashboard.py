"""Views behind the live and history dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.parsing import epoch_millis
from tickerlens.functions.text import contains_any
from tickerlens.operators.news import COIN_KEYWORDS, COIN_SYMBOLS

TRACKED = ("BTC", "ETH", "DOGE")


def history_view(ticks: DataFrame, news: DataFrame, bucket: str = "hour") -> DataFrame:
    """Mean price, tick count and article count per coin and hour.

    ``ticks`` has ``symbol, msg_id, ts, price``.  Articles count for each coin
    whose keywords their content holds.  Hours with ticks or articles appear;
    the two aggregates are outer-joined on (symbol, hour).
    """
    price = (
        ticks.groupBy("symbol", F.date_trunc(bucket, "ts").alias("hour_start"))
        .agg(F.avg("price").alias("mean_price"), F.count(F.lit(1)).alias("tick_count"))
    )
    coins = F.array(
        *[F.when(contains_any(F.col("content"), kws), F.lit(COIN_SYMBOLS[c])) for c, kws in COIN_KEYWORDS.items()]
    )
    arts = (
        news.where(F.col("timestamp").isNotNull())
        .select(
            F.date_trunc(bucket, epoch_millis(F.col("timestamp"))).alias("hour_start"),
            F.explode(F.filter(coins, lambda x: x.isNotNull())).alias("symbol"),
        )
        .groupBy("symbol", "hour_start")
        .agg(F.count(F.lit(1)).alias("article_count"))
    )
    return price.join(arts, ["symbol", "hour_start"], "full").select(
        "symbol",
        "hour_start",
        "mean_price",
        F.coalesce("tick_count", F.lit(0)).cast("bigint").alias("tick_count"),
        F.coalesce("article_count", F.lit(0)).cast("bigint").alias("article_count"),
    )


def latest_per_symbol(
    ticks: DataFrame,
    serving: DataFrame,
    index: DataFrame,
    currencies: Sequence[str] = TRACKED,
) -> DataFrame:
    """Current price, newest forecast and newest news score per currency.

    Each part is a partial aggregate (``max_by``) down to one row per
    currency, or one row in all for the news score; the small results are
    joined on currency.
    """
    price = ticks.groupBy(F.col("symbol").alias("currency")).agg(
        F.max_by("price", F.struct("ts", "msg_id")).alias("last_price")
    )
    fc = serving.groupBy("currency").agg(
        F.max_by(F.struct("end_window", "prediction_lr", "prediction_arf"), "end_window").alias("f")
    )
    # One row per currency, each carrying the newest score: the global
    # aggregate always yields exactly one row, which is fanned out to the
    # fixed currency list without a join.
    base = index.agg(F.max_by("avg_sentiment", "window_start").alias("avg_sentiment")).select(
        F.explode(F.array(*[F.lit(c) for c in currencies])).alias("currency"), "avg_sentiment"
    )
    return (
        base.join(price, "currency", "left")
        .join(fc, "currency", "left")
        .select(
            "currency",
            "last_price",
            F.col("f.end_window").alias("end_window"),
            F.col("f.prediction_lr").alias("prediction_lr"),
            F.col("f.prediction_arf").alias("prediction_arf"),
            "avg_sentiment",
        )
    )
