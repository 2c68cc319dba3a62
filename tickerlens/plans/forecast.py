"""Forecasting jobs: online learners, the seven-value forecast record and
the serving-table writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.arrays import last_n, pad_left_with_mean
from tickerlens.operators import forest as A
from tickerlens.operators import online as O
from tickerlens.operators import serving as V
from tickerlens.operators import windows as W
from tickerlens.operators.joins import place_on_price_line
from tickerlens.plans.news import sentiment_index
from tickerlens.plans.rates import price_windows
from tickerlens.session import materialize, new_work_dir, use_utc
from tickerlens.streaming.jobs import serving_writer


def _with_error(df: DataFrame, out: str) -> DataFrame:
    return W.with_rolling_rmse(df, "real_previous_value", "prediction_previous_value", out)


def prequential_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per coin in window order: forecast the window's last price with online
    least squares on lag features, score it, learn it, forecast the next
    price; with the rolling RMSE of the last 10 forecasts."""
    use_utc(spark)
    windows = materialize(price_windows(spark, root), "price-windows")
    pq = materialize(O.prequential_least_squares(W.lag_features(windows)), "prequential")
    starts = windows.select(F.col("window_end").alias("end_window"), F.col("symbol").alias("currency"), F.col("window_start").alias("start_window"))
    return _with_error(pq, "rolling_rmse").join(starts, ["end_window", "currency"]).select(
        "start_window", "end_window", "currency", "prediction", "rolling_rmse", "real_previous_value", "prediction_previous_value"
    )


def online_forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per coin, forecasts of an online forest of 50 trees that grows window by
    window and replaces trees that drift, with the rolling RMSE of its last 10
    back-tests."""
    use_utc(spark)
    windows = materialize(price_windows(spark, root), "price-windows")
    f = materialize(A.online_forest(W.lag_features(windows)), "forest")
    starts = windows.select(F.col("window_end").alias("end_window"), F.col("symbol").alias("currency"), F.col("window_start").alias("start_window"))
    return _with_error(f, "rolling_rmse").join(starts, ["end_window", "currency"]).select(
        "start_window", "end_window", "currency", "prediction", "rolling_rmse", "real_previous_value", "prediction_previous_value"
    )


def news_aware(windows: DataFrame, sentiment: DataFrame, coin: str = "BTC") -> DataFrame:
    """Forecasts of one coin's online forest with news sentiment as an input, beside the same forest without it.

    ``windows`` are price windows; ``sentiment`` has ``window_end`` and
    ``avg_sentiment``.  ``news_sentiment`` is the score of the last sentiment
    window closed at a window's start, NULL if there is none.  The models see
    only the earlier prices of a window, so one with a single price has no
    back-test (NULL), and rolling errors skip it.
    """
    own = windows.where(F.col("symbol") == coin)
    blank = F.lit(None).cast("string")
    starts = own.select(
        blank.alias("article_id"), blank.alias("asset"), "symbol", F.col("window_start").alias("article_time"), F.col("window_end").alias("end_window")
    )
    scores = sentiment.where("avg_sentiment IS NOT NULL").select(
        F.lit(coin).alias("symbol"), F.col("window_end").alias("ts"), F.lit(0).cast("long").alias("msg_id"), F.col("avg_sentiment").alias("price")
    )
    news = place_on_price_line(starts, scores, keep="end_window").select("end_window", F.col("price_usd").alias("news_sentiment"))

    size, width = F.size("prices"), W.N_LAGS - 1
    earlier = F.when(size > 1, F.slice("prices", 1, size - 1)).otherwise(F.col("prices"))
    lags = own.select(
        F.col("window_start").alias("start_window"),
        F.col("window_end").alias("end_window"),
        F.col("symbol").alias("currency"),
        (size > 1).alias("tested"),
        pad_left_with_mean(last_n(earlier, width), width).alias("train_features"),
        F.element_at("prices", -1).alias("target"),
        pad_left_with_mean(last_n(F.col("prices"), width), width).alias("next_features"),
    )
    lags = materialize(lags.join(news, "end_window"), "news-lags")
    both = lags.select("start_window", "end_window", "currency", "news_sentiment", "tested", F.col("target").alias("real_previous_value"))
    for suffix, inputs in (("", ("news_sentiment",)), ("_no_news", ())):
        forecasts = A.online_forest(lags, inputs=inputs).select(
            "end_window",
            F.col("prediction_previous_value").alias(f"prediction_previous_value{suffix}"),
            F.col("prediction").alias(f"prediction{suffix}"),
        )
        both = both.join(forecasts, "end_window").withColumn(
            f"prediction_previous_value{suffix}", F.when(F.col("tested"), F.col(f"prediction_previous_value{suffix}"))
        )
    both = materialize(both, "news-forecasts")
    for suffix in ("", "_no_news"):
        both = W.with_rolling_rmse(both, "real_previous_value", f"prediction_previous_value{suffix}", f"rolling_rmse{suffix}")
    results = [f"{c}{suffix}" for suffix in ("", "_no_news") for c in ("prediction_previous_value", "prediction", "rolling_rmse")]
    return both.select("start_window", "end_window", "news_sentiment", "real_previous_value", *results)


def news_aware_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of the next Bitcoin price with and without news sentiment, to see whether news helps."""
    windows = materialize(price_windows(spark, root), "price-windows")
    return news_aware(windows, materialize(sentiment_index(spark, root), "sentiment-index"))


def forecast_record(spark: SparkSession, root: str) -> DataFrame:
    """The seven-value record per coin and window: forest forecast and its
    rolling RMSE, trend forecast and its rolling RMSE, the actual price, and
    both back-test forecasts."""
    use_utc(spark)
    windows = materialize(price_windows(spark, root), "price-windows")
    trend = W.trend_forecast_with_error(windows)
    forest = _with_error(materialize(A.online_forest(W.lag_features(windows)), "forest"), "rolling_rmse").select(
        "end_window",
        "currency",
        F.col("prediction").alias("prediction_arf"),
        F.col("rolling_rmse").alias("rolling_rmse_arf"),
        F.col("prediction_previous_value").alias("prediction_previous_value_arf"),
    )
    return trend.join(forest, ["end_window", "currency"], "left").select(
        "start_window",
        "end_window",
        "currency",
        "prediction_arf",
        "rolling_rmse_arf",
        "prediction_lr",
        "rolling_rmse_lr",
        "real_previous_value",
        "prediction_previous_value_lr",
        "prediction_previous_value_arf",
    )


def price_forecasts(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """The forecasting job end to end: forecast records written to the
    serving table through the keyed micro-batch writer, then read back
    merged (last write wins per window end and coin)."""
    use_utc(spark)
    table = f"{work_dir or new_work_dir(spark, 'serving')}/ratespredictions"
    serving_writer(table)(forecast_record(spark, root), 0)
    return V.merge_latest(spark.read.parquet(table))
