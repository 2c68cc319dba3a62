"""Streaming jobs: price windows, incremental curation, news replay,
sentiment publication and the serving-table writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions.json import window_score_message
from tickerlens.operators import rates as R
from tickerlens.operators import sentiment as S
from tickerlens.operators import windows as W
from tickerlens.operators.messages import rate_messages
from tickerlens.session import use_utc
from tickerlens.sources.schemas import NEWS_ARTICLES, RATE_TICKS
from tickerlens.streaming.core import file_stream, run_available, run_batches


def price_windows_stream(ticks: DataFrame, delay: str = "1 hour", size: str = "110 seconds", slide: str = "10 seconds") -> DataFrame:
    """Sliding price windows on a stream of price messages.

    The watermark trails the newest poll time by ``delay``; a window is
    emitted once, in append mode, when the watermark passes its end, and
    ticks older than the watermark are dropped as late.  Choose ``delay``
    above the worst lateness expected to keep every tick.
    """
    clean = R.usable_ticks(ticks).withWatermark("ts", delay)
    return W.price_windows(clean, size, slide)


def run_price_windows(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    delay: str = "1 hour",
    max_files_per_trigger: int = 4,
) -> dict | None:
    """Maintain the sliding price windows from landed price files."""
    use_utc(spark)
    ticks = file_stream(spark, landing, RATE_TICKS, max_files_per_trigger)
    return run_available(price_windows_stream(ticks, delay), sink, checkpoint)


def run_incremental_rates_load(spark: SparkSession, landing: str, table: str, checkpoint: str) -> dict | None:
    """Append to the curated rates table only rows of files not loaded before.

    The checkpoint records which landed files were read; a run with no new
    files adds no rows, and a stopped run resumes from the checkpoint.
    """
    use_utc(spark)
    ticks = file_stream(spark, landing, RATE_TICKS)
    return run_available(R.curate_rates(ticks), table, checkpoint)


def run_news_replay(spark: SparkSession, landing: str, sink: str, checkpoint: str, files_per_trigger: int = 2) -> dict | None:
    """Read the news archive folder as a stream, a few files per trigger."""
    news = file_stream(spark, landing, NEWS_ARTICLES, files_per_trigger)
    return run_available(news.select(*[f.name for f in NEWS_ARTICLES.fields]), sink, checkpoint)


ARTICLE_SCORES = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("score", T.DoubleType())])


def folder_writer(table: str, shape=lambda batch: batch):
    """``foreachBatch`` handler writing ``shape`` of each micro-batch into its own folder.

    A replayed batch replaces its own folder, so it never adds rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    return handle


def article_score_stream(spark: SparkSession, news: DataFrame, lexicon, work: str) -> DataFrame:
    """Stream of ``ts, score`` of the Bitcoin articles of the stream ``news``.

    Each micro-batch of articles is scored and written below ``work``; the
    returned stream reads what was written, so it can be aggregated by window.
    """
    run_batches(news, folder_writer(f"{work}/scores", lambda batch: S.scored_bitcoin_articles(batch, lexicon)), f"{work}/scoring")
    return file_stream(spark, f"{work}/scores", ARTICLE_SCORES).select("ts", "score")


def run_sentiment_topic(
    spark: SparkSession,
    landing: str,
    lexicon,
    topic: str,
    checkpoint: str,
    delay: str = "2 minutes",
    size: str = "2 minutes",
) -> dict | None:
    """Publish the sentiment index of a news stream as keyless JSON messages,
    each window once, when the watermark closes it."""
    use_utc(spark)
    scored = article_score_stream(spark, file_stream(spark, landing, NEWS_ARTICLES), lexicon, checkpoint)
    index = S.window_average(scored.withWatermark("ts", delay), size)
    return run_available(window_score_message(index), topic, f"{checkpoint}/publishing")


def run_rate_relay(spark: SparkSession, landing: str, topic: str, checkpoint: str) -> dict | None:
    """Copy price messages to another topic as keyless JSON values."""
    ticks = file_stream(spark, landing, RATE_TICKS)
    return run_available(rate_messages(ticks), topic, checkpoint)


def serving_writer(table: str):
    """``foreachBatch`` handler landing each micro-batch in its own ``batch_id`` folder.

    A replayed batch overwrites its own folder only, so replays never add
    rows; readers merge the folders with ``serving.merge_latest``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("written_at", F.current_timestamp())
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    return handle


def preview_writer(table: str, n: int = 20):
    """``foreachBatch`` handler keeping the first ``n`` rows of each micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            batch.limit(n)
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table)
        )

    return handle


def run_preview(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, n: int = 20) -> dict | None:
    """Keep the first ``n`` rows of every micro-batch of ``stream`` for inspection."""
    return run_batches(stream, preview_writer(table, n), checkpoint)



SENTIMENT_MESSAGE = T.StructType(
    [
        T.StructField(
            "window",
            T.StructType([T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]),
        ),
        T.StructField("avg_sentiment", T.DoubleType()),
    ]
)
TOPIC_RECORD = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])


def sentiment_topic_stream(spark: SparkSession, topic: str) -> DataFrame:
    """Sentiment-index messages of a topic folder as ``window_start, avg_sentiment`` rows."""
    from tickerlens.functions.json import MESSAGE_TIME_FORMAT

    raw = file_stream(spark, topic, TOPIC_RECORD)
    m = F.from_json("value", SENTIMENT_MESSAGE, {"timestampFormat": MESSAGE_TIME_FORMAT})
    return raw.select(m.alias("m")).select(F.col("m.window.start").alias("window_start"), F.col("m.avg_sentiment").alias("avg_sentiment"))


def rates_with_sentiment_stream(ticks: DataFrame, scores: DataFrame, size: str = "2 minutes", delay: str = "10 minutes") -> DataFrame:
    """BTC ticks left-outer-joined to the sentiment index of their window, as a
    stream-stream join.

    Each side is watermarked on its window start, the only event-time column
    a side may carry into the join, so the tick time travels as microseconds
    and is restored afterwards.  A tick whose window never gets a score is
    emitted with NULL once both watermarks pass its window.
    """
    from tickerlens.operators.joins import windowed_ticks

    t = windowed_ticks(ticks, size)
    t = t.withColumn("_tick_us", F.unix_micros("currency_timestamp")).drop("currency_timestamp").withWatermark("window_start", delay)
    s = scores.select(F.col("window_start").alias("_s_start"), "avg_sentiment").withWatermark("_s_start", delay)
    joined = t.join(s, F.expr("window_start = _s_start"), "leftOuter")
    return joined.select(
        "window_start",
        "window_end",
        "msg_id",
        "id",
        "symbol",
        "changePercent24Hr",
        "priceUsd",
        F.timestamp_micros("_tick_us").alias("currency_timestamp"),
        "avg_sentiment",
    )


def run_rates_with_sentiment(
    spark: SparkSession,
    tick_landing: str,
    topic: str,
    sink: str,
    checkpoint: str,
    delay: str = "10 minutes",
) -> dict | None:
    """Enrich landed price messages with the sentiment topic into a JSON topic folder."""
    from tickerlens.functions.json import encode_json

    use_utc(spark)
    ticks = file_stream(spark, tick_landing, RATE_TICKS)
    joined = rates_with_sentiment_stream(ticks, sentiment_topic_stream(spark, topic), delay=delay)
    return run_available(encode_json(joined), sink, checkpoint, fmt="json")


LAG_FEATURES = T.StructType(
    [
        T.StructField("end_window", T.TimestampType()),
        T.StructField("currency", T.StringType()),
        T.StructField("train_features", T.ArrayType(T.DoubleType())),
        T.StructField("target", T.DoubleType()),
        T.StructField("next_features", T.ArrayType(T.DoubleType())),
    ]
)
PREQUENTIAL_OUTPUT = (
    "end_window timestamp, currency string, prediction_previous_value double, real_previous_value double, "
    "prediction double, rolling_rmse double"
)
LEARNER_STATE = "a array<double>, b array<double>, n bigint, err array<double>, last_end timestamp"


def _least_squares_step(ridge: float, n_rel: int, n_errors: int = 10):
    """Stateful update for ``applyInPandasWithState``: per coin, in window
    order, forecast from the stored sufficient statistics, then add the
    window to them.  Windows not newer than the last one learned are skipped,
    so a replayed micro-batch does not learn twice."""

    def step(key, batches, state):
        import numpy as np
        import pandas as pd

        dim = n_rel + 1
        upper = np.triu_indices(dim)
        if state.exists:
            a_flat, b_vec, n, err, last_end = state.get
            a_flat, b_vec, err = np.array(a_flat, dtype=float), np.array(b_vec, dtype=float), list(err)
        else:
            a_flat, b_vec, n, err, last_end = np.zeros(len(upper[0])), np.zeros(dim), 0, [], None
        rows = pd.concat(list(batches)).sort_values("end_window")

        def forecast(features):
            base = features[-1]
            if n == 0:
                return base
            m = np.zeros((dim, dim))
            m[upper] = a_flat
            m = m + m.T - np.diag(np.diag(m))
            m = m + (ridge * np.trace(m) / (dim * n) + 1e-12) * np.eye(dim)
            theta = np.linalg.solve(m, b_vec)
            z = np.append(np.asarray(features[:n_rel]) - base, 1.0)
            return base + float(z @ theta)

        out = []
        for r in rows.itertuples(index=False):
            if last_end is not None and r.end_window <= last_end:
                continue
            x = np.asarray(r.train_features, dtype=float)
            prev = forecast(x)
            z = np.append(x[:n_rel] - x[-1], 1.0)
            a_flat = a_flat + np.outer(z, z)[upper]
            b_vec = b_vec + z * (r.target - x[-1])
            n += 1
            last_end = r.end_window
            err = ([float(e) for e in err] + [float((r.target - prev) ** 2)])[-n_errors:]
            nxt = forecast(np.asarray(r.next_features, dtype=float))
            out.append((r.end_window, key[0], prev, r.target, nxt, float(np.sqrt(np.mean(err)))))
        state.update((a_flat.tolist(), b_vec.tolist(), int(n), err, last_end))
        cols = ["end_window", "currency", "prediction_previous_value", "real_previous_value", "prediction", "rolling_rmse"]
        yield pd.DataFrame(out, columns=cols)

    return step


def prequential_stream(lags: DataFrame, ridge: float = 100.0) -> DataFrame:
    """Prequential online least squares on a stream of lag features.

    Each coin's sufficient statistics and its last ten squared errors live in
    Spark's state store, keyed by coin and checkpointed with the query, so a
    restart resumes the model instead of forgetting it.  Within a micro-batch windows are taken in
    order; across micro-batches windows must arrive in order, as the windows
    stream emits them (it only emits closed windows, newer than the last).
    Agrees with ``prequential_least_squares``.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    return lags.groupBy("currency").applyInPandasWithState(
        _least_squares_step(ridge, 8), PREQUENTIAL_OUTPUT, LEARNER_STATE, "append", GroupStateTimeout.NoTimeout
    )


def run_prequential(spark: SparkSession, lag_landing: str, sink: str, checkpoint: str, ridge: float = 100.0) -> dict | None:
    """Run the streaming learner over landed lag-feature files into a file sink."""
    return run_available(prequential_stream(file_stream(spark, lag_landing, LAG_FEATURES), ridge), sink, checkpoint)


def run_lag_features(
    spark: SparkSession,
    landing: str,
    sink: str,
    checkpoint: str,
    delay: str = "1 hour",
    max_files_per_trigger: int = 4,
) -> dict | None:
    """First query of the streaming forecaster: closed price windows of landed
    price files, turned into lag features and appended to a folder that the
    learner query (``run_prequential``) reads in window order.

    The learner runs as a second query because keyed state cannot follow a
    windowed aggregation within one append-mode query.
    """
    use_utc(spark)
    ticks = file_stream(spark, landing, RATE_TICKS, max_files_per_trigger)
    lags = W.lag_features(price_windows_stream(ticks, delay))
    return run_available(lags, sink, checkpoint)


def rates_with_news_stream(ticks: DataFrame, scored: DataFrame, size: str = "5 minutes", delay: str = "10 minutes") -> DataFrame:
    """BTC ticks joined to the windowed mean sentiment of Bitcoin articles in
    one streaming query: a watermarked window aggregate of the article scores
    (``ts, score``) chained into a left outer stream-stream join on the window start."""
    from tickerlens.operators.joins import windowed_ticks

    scores = S.window_average(scored.withWatermark("ts", delay), size)
    s = scores.select(F.col("window_start").alias("_s_start"), "avg_sentiment")
    t = windowed_ticks(ticks, size, time_name="tick_time")
    t = t.withColumn("_tick_us", F.unix_micros("tick_time")).drop("tick_time").withWatermark("window_start", delay)
    joined = t.join(s, F.expr("window_start = _s_start"), "leftOuter")
    return joined.select(
        "window_start",
        "window_end",
        "msg_id",
        "id",
        "symbol",
        "changePercent24Hr",
        "priceUsd",
        F.timestamp_micros("_tick_us").alias("tick_time"),
        "avg_sentiment",
    )


def run_rates_with_news(
    spark: SparkSession,
    tick_landing: str,
    news_landing: str,
    lexicon,
    sink: str,
    checkpoint: str,
    delay: str = "10 minutes",
) -> dict | None:
    """Run the one-query enrichment over landed price and news files into a file sink."""
    use_utc(spark)
    ticks = file_stream(spark, tick_landing, RATE_TICKS)
    scored = article_score_stream(spark, file_stream(spark, news_landing, NEWS_ARTICLES), lexicon, checkpoint)
    return run_available(rates_with_news_stream(ticks, scored, delay=delay), sink, f"{checkpoint}/joining")


def sentiment_topic_table(spark: SparkSession, topic: str) -> DataFrame:
    """The windows published to a sentiment topic so far: ``window_start, window_end, avg_sentiment``."""
    from tickerlens.functions.json import MESSAGE_TIME_FORMAT

    message = F.from_json("value", SENTIMENT_MESSAGE, {"timestampFormat": MESSAGE_TIME_FORMAT})
    return spark.read.schema(TOPIC_RECORD).parquet(topic).select(message.alias("m")).select(
        F.col("m.window.start").alias("window_start"), F.col("m.window.end").alias("window_end"), "m.avg_sentiment"
    )


def run_live_rates(spark: SparkSession, tick_landing: str, topic: str, sink: str, checkpoint: str) -> dict | None:
    """Enrich landed Bitcoin ticks at once with the last sentiment window
    closed at their time, out of those the topic holds, as JSON messages."""
    from tickerlens.functions.json import encode_json
    from tickerlens.operators.joins import with_last_closed_score

    use_utc(spark)
    enrich = lambda batch: encode_json(with_last_closed_score(batch, sentiment_topic_table(spark, topic)))
    return run_batches(file_stream(spark, tick_landing, RATE_TICKS), folder_writer(sink, enrich), checkpoint)


def run_serving_upsert(spark: SparkSession, batches: DataFrame, table: str, checkpoint: str) -> dict | None:
    """Write a stream of forecast rows to the serving table, once per micro-batch.

    Readers merge the folders with ``serving.merge_latest``, by which a later
    write of a key replaces an earlier one.
    """
    return run_batches(batches, folder_writer(table), checkpoint)


FORECAST_RECORD = (
    "start_window timestamp, end_window timestamp, currency string, prediction_arf double, rolling_rmse_arf double, "
    "prediction_lr double, rolling_rmse_lr double, real_previous_value double, prediction_previous_value_lr double, "
    "prediction_previous_value_arf double"
)
FORECAST_STATE = "forest binary, err_arf array<double>, err_lr array<double>, last_end timestamp"


def _forecast_step(trees: int, seed: int, n_errors: int):
    """Stateful update per coin: for each new window, in order, the forest
    forecasts it, learns it and forecasts the next price; forest and trend are
    scored into their last ``n_errors`` errors.  Windows not newer than the
    last one learned are skipped, so a replayed micro-batch does not learn twice."""

    def step(key, batches, state):
        import numpy as np
        import pandas as pd

        from tickerlens.operators.forest import Forest, relative

        forest, errors, last_end = None, ([], []), None
        if state.exists:
            packed, err_arf, err_lr, last_end = state.get
            forest, errors = Forest.load(packed), (list(err_arf), list(err_lr))
        out = []
        for r in pd.concat(list(batches)).sort_values("end_window").itertuples(index=False):
            if last_end is not None and r.end_window <= last_end:
                continue
            now, ahead = np.asarray(r.train_features, float), np.asarray(r.next_features, float)
            forest = forest or Forest(len(now) - 1, trees, seed)
            before, after = forest.step(relative(now), r.target - now[-1], relative(ahead))
            last_end = r.end_window
            rmse = []
            for held, forecast in zip(errors, (now[-1] + before, r.prediction_previous_value_lr)):
                held.append(float((r.real_previous_value - forecast) ** 2))
                del held[:-n_errors]
                rmse.append(float(np.sqrt(np.mean(held))))
            out.append(
                (r.start_window, last_end, key[0], ahead[-1] + after, rmse[0], r.prediction_lr, rmse[1])
                + (r.real_previous_value, r.prediction_previous_value_lr, now[-1] + before)
            )
        if out:
            state.update((forest.dump(), *errors, last_end))
        yield pd.DataFrame(out, columns=[f.split()[0] for f in FORECAST_RECORD.split(", ")])

    return step


def window_records(windows: DataFrame) -> DataFrame:
    """Per closed window: trend forecasts and lag features, the stateless part
    of the forecast record, in one projection of each window row so that a
    micro-batch is computed once."""
    cols = {**W.trend_columns(F.col("prices")), **W.lag_columns(F.col("prices"))}
    return windows.select(
        F.col("window_end").alias("end_window"),
        F.col("symbol").alias("currency"),
        F.col("window_start").alias("start_window"),
        *[c.alias(name) for name, c in cols.items()],
    )


def forecast_record_stream(records: DataFrame, trees: int = 50, seed: int = 42, n_errors: int = 10) -> DataFrame:
    """The seven-value forecast record on a stream of window records.

    Each coin's forest and both error buffers live in the state store, so a
    restart goes on with the trees grown so far.  Agrees with
    ``plans.forecast.forecast_record``.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    return records.groupBy("currency").applyInPandasWithState(
        _forecast_step(trees, seed, n_errors), FORECAST_RECORD, FORECAST_STATE, "append", GroupStateTimeout.NoTimeout
    )


WINDOW_RECORD = T.StructType(
    [
        T.StructField("end_window", T.TimestampType()),
        T.StructField("currency", T.StringType()),
        T.StructField("start_window", T.TimestampType()),
        T.StructField("prediction_lr", T.DoubleType()),
        T.StructField("real_previous_value", T.DoubleType()),
        T.StructField("prediction_previous_value_lr", T.DoubleType()),
        T.StructField("train_features", T.ArrayType(T.DoubleType())),
        T.StructField("target", T.DoubleType()),
        T.StructField("next_features", T.ArrayType(T.DoubleType())),
    ]
)


def run_window_records(spark: SparkSession, landing: str, sink: str, checkpoint: str, delay: str = "1 hour") -> dict | None:
    """First query of the streaming forecaster: closed price windows of landed
    price files turned into window records (trend forecasts and lag features)."""
    use_utc(spark)
    windows = price_windows_stream(file_stream(spark, landing, RATE_TICKS), delay)
    return run_batches(windows, _window_record_writer(sink), checkpoint)


def _window_record_writer(sink: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        (
            window_records(batch)
            .select(*[f.name for f in WINDOW_RECORD.fields])
            .write.mode("overwrite")
            .parquet(f"{sink}/batch={batch_id}")
        )

    return handle


def run_forecasts(spark: SparkSession, records: str, table: str, checkpoint: str) -> dict | None:
    """Second query of the streaming forecaster: forecast records of new window
    records, written to the serving table once per micro-batch."""
    stream = file_stream(spark, records, WINDOW_RECORD)
    return run_batches(forecast_record_stream(stream.drop("batch")), serving_writer(table), checkpoint)
