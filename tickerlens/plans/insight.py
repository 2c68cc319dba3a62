"""Jobs that judge forecasts and set the news beside prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.parsing import epoch_millis, parse_finite_decimal
from tickerlens.operators.news import SEARCH_ASSETS, asset_matches
from tickerlens.operators.sentiment import Lexicon
from tickerlens.operators.serving import merge_latest
from tickerlens.session import materialize, use_utc
from tickerlens.sources import tables

#: A letter or digit of any script.
ALNUM = r"[\p{L}\p{Nd}]"


def _priced_ticks(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``name, timestamp, msg_id, price`` of messages with a time and a finite price above zero."""
    ticks = tables.rate_ticks(spark, root).select(name, "timestamp", "msg_id", parse_finite_decimal(F.col("priceUsd")).alias("price"))
    return ticks.where(F.col(name).isNotNull() & F.col("timestamp").isNotNull() & (F.col("price") > 0))


def current_articles(spark: SparkSession, root: str) -> DataFrame:
    """Every archived article once, in its latest version: the one landed on
    the last day and, among those, the longest; with the number of its
    landings and of its different texts.

    Different texts are told apart by their SHA-256 and counted from rows of
    their own, so the texts themselves are shuffled once.
    """
    news = tables.news_articles(spark, root)
    copied = ["provider", "day", "title", "content", "language", "url", "timestamp"]
    rank = F.struct("day", F.coalesce(F.length("content"), F.lit(-1)))
    landings = news.select("article_id", F.struct(*copied).alias("row"), rank.alias("rank"))
    texts = news.select("article_id", F.unhex(F.sha2("content", 256)).alias("text")).distinct().select("article_id", F.lit(True).alias("is_text"))
    found = (
        landings.unionByName(texts, allowMissingColumns=True)
        .groupBy("article_id")
        .agg(F.max_by("row", "rank").alias("row"), F.count("rank").alias("landing_count"), F.count("is_text").alias("version_count"))
    )
    return found.select("article_id", "row.*", "landing_count", "version_count")


def forecast_scorecard(spark: SparkSession, root: str, reach_seconds: int = 20) -> DataFrame:
    """Errors of both served forecasts per coin and day against the first price
    within ``reach_seconds`` after the window, beside repeating the last price.

    Forecasts and ticks meet in time slots as long as the reach, so each
    forecast looks at two slots.
    """
    use_utc(spark)
    reach = reach_seconds * 1_000_000
    slot = lambda micros: F.floor(micros / reach)
    served = materialize(merge_latest(tables.forecast_batches(spark, root)), "served-forecasts")
    end = F.unix_micros("end_window")
    ticks = _priced_ticks(spark, root, "symbol").select(
        F.col("symbol").alias("currency"), (F.col("timestamp") * 1000).alias("at"), "msg_id", "price", slot(F.col("timestamp") * 1000).alias("slot")
    )
    wanted = served.select("currency", "end_window", F.explode(F.array(slot(end), slot(end) + 1)).alias("slot"))
    actual = (
        wanted.join(ticks, ["currency", "slot"])
        .where((F.col("at") >= end) & (F.col("at") < end + reach))
        .groupBy("currency", "end_window")
        .agg(F.min_by("price", F.struct("at", "msg_id")).alias("actual"))
    )
    values = {"rmse_lr": "prediction_lr", "rmse_arf": "prediction_arf", "rmse_last_price": "real_previous_value"}
    scored = F.col("actual").isNotNull()
    for name in values.values():
        scored = scored & F.coalesce(F.abs(name) < float("inf"), F.lit(False))
    error = lambda name: F.sqrt(F.avg(F.when(F.col("scored"), F.pow(F.col("actual") - F.col(name), 2))))
    return (
        served.join(actual, ["currency", "end_window"], "left")
        .withColumn("scored", scored)
        .groupBy("currency", F.to_date("end_window").alias("day"))
        .agg(
            F.count("*").alias("forecast_count"),
            F.count_if("scored").alias("scored_count"),
            *(error(name).alias(out) for out, name in values.items()),
        )
    )


def sentiment_lead_lag(spark: SparkSession, root: str, lags: int = 24) -> DataFrame:
    """Correlation of hourly news tone with the coin's hourly price change,
    the change taken from ``lags`` hours before to ``lags`` hours after."""
    hour = F.floor(F.col("timestamp") / 3_600_000).alias("hour")
    news = tables.news_articles(spark, root).where(F.col("timestamp").isNotNull()).select("title", "content", "timestamp")
    scored = Lexicon(tables.sentiment_lexicon(spark, root)).with_polarity(asset_matches(news))
    tone = scored.groupBy("asset", hour).agg(F.avg("polarity").alias("tone"))
    names = F.create_map(*(F.lit(x) for asset, symbol in SEARCH_ASSETS.items() for x in (symbol, asset)))
    ticks = _priced_ticks(spark, root, "symbol").where(F.col("symbol").isin(*SEARCH_ASSETS.values()))
    close = materialize(
        ticks.groupBy(names[F.col("symbol")].alias("asset"), hour).agg(F.max_by("price", F.struct("timestamp", "msg_id")).alias("price")), "hourly-prices"
    )
    before = close.select("asset", (F.col("hour") + 1).alias("hour"), F.col("price").alias("before"))
    change = close.join(before, ["asset", "hour"]).select("asset", F.col("hour").alias("moved"), (F.col("price") / F.col("before") - 1).alias("change"))
    shifted = tone.select("asset", "hour", "tone", F.explode(F.sequence(F.lit(-lags), F.lit(lags))).alias("lag_hours"))
    pairs = shifted.withColumn("moved", F.col("hour") + F.col("lag_hours")).join(change, ["asset", "moved"])
    varied = (F.min("tone") < F.max("tone")) & (F.min("change") < F.max("change")) & (F.count("*") >= 3)
    found = pairs.groupBy("asset", "lag_hours").agg(F.count("*").alias("pair_count"), F.when(varied, F.corr("tone", "change")).alias("correlation"))
    every = spark.range(-lags, lags + 1).select(
        F.explode(F.array(*map(F.lit, SEARCH_ASSETS))).alias("asset"), F.col("id").cast("int").alias("lag_hours")
    )
    return every.join(found, ["asset", "lag_hours"], "left").withColumn("pair_count", F.coalesce("pair_count", F.lit(0).cast("bigint")))


def _named_assets(news: DataFrame, catalog: DataFrame) -> DataFrame:
    """``_id, asset_id`` for every text that contains an alias of the asset as a whole word.

    An alias can only occur where its first word does, so words are joined
    first; aliases of more than one word are then looked up in the text.
    """
    first = F.regexp_extract("alias", f"{ALNUM}+", 0)
    aliases = catalog.select("asset_id", F.explode("aliases").alias("alias")).where(F.col("alias") != "").withColumn("word", first)
    text = F.concat_ws("\n", "title", "content")
    # The empty word stands for aliases made of other characters only.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(f"({ALNUM}+)"), 1)))
    near = news.select("_id", F.explode(words).alias("word")).join(aliases, "word")
    whole = near.where(F.col("alias") == F.col("word")).select("_id", "asset_id")
    quoted = F.regexp_replace("alias", f"([^\\p{{L}}\\p{{Nd}}])", r"\\$1")
    pattern = F.concat(F.lit(f"(?<!{ALNUM})"), quoted, F.lit(f"(?!{ALNUM})"))
    inside = lambda name: F.coalesce(F.regexp_like(name, pattern), F.lit(False))
    longer = near.where(F.col("alias") != F.col("word")).join(news, "_id").where(inside(F.col("title")) | inside(F.col("content")))
    return whole.unionAll(longer.select("_id", "asset_id")).distinct()


def asset_daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per listed asset and UTC day: how many articles name it and in what
    tone, beside its first and last price and their relative change."""
    use_utc(spark)
    day = F.to_date(epoch_millis(F.col("timestamp"))).alias("day")
    catalog = tables.asset_catalog(spark, root)
    news = tables.news_articles(spark, root).where(F.col("timestamp").isNotNull())
    scored = Lexicon(tables.sentiment_lexicon(spark, root)).with_polarity(news.select("title", "content", day))
    scored = materialize(scored.withColumn("_id", F.monotonically_increasing_id()), "scored-articles")
    named = _named_assets(scored.select("_id", "title", "content"), catalog).join(scored.select("_id", "day", "polarity"), "_id")
    told = named.groupBy("asset_id", "day").agg(F.count("*").alias("article_count"), F.avg("polarity").alias("mean_polarity"))
    order: Column = F.struct("timestamp", "msg_id")
    priced = (
        _priced_ticks(spark, root, "id")
        .groupBy(F.col("id").alias("asset_id"), day)
        .agg(F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"))
    )
    return catalog.select("asset_id", "symbol").join(told.join(priced, ["asset_id", "day"], "full"), "asset_id").select(
        "asset_id",
        "symbol",
        "day",
        F.coalesce("article_count", F.lit(0).cast("bigint")).alias("article_count"),
        "mean_polarity",
        "first_price",
        "last_price",
        (F.col("last_price") / F.col("first_price") - 1).alias("price_change"),
    )
