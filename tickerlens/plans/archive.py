"""Jobs that land, export, list and replay the raw archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions.parsing import epoch_millis, utc_day
from tickerlens.operators import landing as L
from tickerlens.operators import rates as R
from tickerlens.session import new_work_dir, use_utc
from tickerlens.sources import archive, tables
from tickerlens.sources.schemas import NEWS_ARTICLES, RATE_TICKS
from tickerlens.streaming import jobs as SJ
from tickerlens.streaming.core import table_stream

#: Stored bytes of a micro-batch of news; small files share one, so that many of them cost little more than one large file.
BATCH_BYTES = 1 << 30
LANDED_TICKS = T.StructType([*RATE_TICKS.fields, T.StructField("day", T.StringType())])
CURATED_RATES = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("rateusd", T.DoubleType()),
        T.StructField("time_stamp", T.TimestampType()),
    ]
)


def land_rate_ticks(ticks: DataFrame, path: str) -> None:
    """Land price messages unchanged, one folder per UTC day of their poll time."""
    archive.land_partitioned(ticks.withColumn("day", utc_day(epoch_millis(F.col("timestamp")))), path, ["day"])


def land_news(news: DataFrame, path: str) -> None:
    """Land news rows by provider and day folder, as the archive is laid out."""
    archive.land_partitioned(news, path, ["provider", "day"])


def archive_rates_by_day(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Land raw price messages by UTC day of poll time and count what each
    day folder holds, read back from the files."""
    use_utc(spark)
    out = work_dir or new_work_dir(spark, "rates-archive")
    land_rate_ticks(tables.rate_ticks(spark, root), out)
    landed = archive.read_landed(spark, out, LANDED_TICKS)
    return landed.groupBy("day").agg(F.count(F.lit(1)).alias("row_count"))


def export_rates_csv(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Export the curated rates as CSV with a header, returning the rows read back."""
    use_utc(spark)
    out = work_dir or new_work_dir(spark, "rates-csv")
    archive.export_csv(R.curate_rates(tables.rate_ticks(spark, root)), out)
    return archive.read_csv(spark, out, CURATED_RATES)


def landing_inventory(spark: SparkSession, archive_root: str) -> DataFrame:
    """Every file of a landed archive with its size and its folder's file count and bytes."""
    return L.inventory(L.list_files(spark, archive_root))


def newest_landing(spark: SparkSession, archive_root: str, day: str | None = None) -> DataFrame:
    """Last listed file of one day's folder of a price archive landed by day
    (default: the newest day folder present).  Lists file metadata only."""
    files = L.list_files(spark, archive_root)
    if day is None:
        day = (
            files.select(F.regexp_extract("folder", r"/day=([0-9]{4}-[0-9]{2}-[0-9]{2})$", 1).alias("d"))
            .where(F.col("d") != "")
            .agg(F.max("d").alias("d"))
            .first()["d"]
        )
    return L.newest_landing(files, f"/day={day}")


def incremental_rates_load(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Load price files landed since the last run into the curated rates table
    (the checkpoint remembers loaded files) and return the table."""
    SJ.run_incremental_rates_load(spark, landing, table, checkpoint)
    return spark.read.schema(CURATED_RATES).parquet(table)


def replay_news_archive(
    spark: SparkSession, archive_root: str, sink: str, checkpoint: str, files_per_trigger: int = 8
) -> DataFrame:
    """Replay a landed news archive as a stream, a few files per trigger,
    resuming from the checkpoint, and return everything delivered so far."""
    SJ.run_news_replay(spark, archive_root, sink, checkpoint, files_per_trigger)
    return spark.read.schema(NEWS_ARTICLES).parquet(sink)


def preview_batches(spark: SparkSession, root: str, n: int = 20, work_dir: str | None = None) -> DataFrame:
    """The first ``n`` rows of each micro-batch when the price and news tables
    are read as streams, each row shown as JSON text."""
    out = work_dir or new_work_dir(spark, "preview")
    parts = []
    for name, schema in (("rate_ticks", RATE_TICKS), ("news_articles", NEWS_ARTICLES)):
        stream = table_stream(spark, root, name, schema, 1)
        shown = stream.select(F.lit(name).alias("source"), F.to_json(F.struct(*stream.columns)).alias("row"))
        SJ.run_preview(spark, shown, f"{out}/{name}", f"{out}/{name}-checkpoint", n)
        parts.append(spark.read.parquet(f"{out}/{name}"))
    return parts[0].unionByName(parts[1]).select("source", "batch_id", "row")


def curate_rates_archive(spark: SparkSession, archive_root: str, table: str) -> DataFrame:
    """The batch curation job: read the raw price archive (landed by day) with
    its declared schema, curate it, and write the curated table partitioned
    by day.

    Writing uses dynamic partition overwrite, so re-running a day replaces that
    day's rows while other days stay; a new table is created when missing.
    A re-run day without any followed coin left becomes empty.  Returns the
    curated table as stored.
    """
    use_utc(spark)
    raw = archive.read_landed(spark, archive_root, LANDED_TICKS)
    curated = R.curate_rates(raw).withColumn("day", utc_day(F.col("time_stamp")))
    archive.land_partitioned(curated, table, ["day"])
    read = lambda: archive.read_landed(spark, table, T.StructType([*CURATED_RATES.fields, T.StructField("day", T.StringType())]))
    followed = F.count_if(F.col("symbol").isin(*R.TRACKED_SYMBOLS))
    emptied = raw.groupBy("day").agg(followed.alias("followed")).where("followed = 0 and day is not null")
    for (day,) in read().select("day").distinct().join(emptied, "day").select("day").collect():
        spark.createDataFrame([], CURATED_RATES).write.mode("overwrite").parquet(f"{table}/day={day}")
    return read().drop("day")


CURATED_NEWS = T.StructType(
    [
        T.StructField("article_id", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("time_stamp", T.TimestampType()),
        T.StructField("mentions_bitcoin", T.BooleanType()),
        T.StructField("mentions_ethereum", T.BooleanType()),
        T.StructField("mentions_dogecoin", T.BooleanType()),
    ]
)


def curate_news_archive(spark: SparkSession, archive_root: str, table: str) -> DataFrame:
    """The batch news curation job: read the raw archive by provider and day
    folder, keep Bitcoin articles with their mention flags, and append them to
    the curated news table (Parquet, created when missing).  Returns the table."""
    from tickerlens.operators.news import curate_news

    use_utc(spark)
    raw = archive.read_landed(spark, archive_root, NEWS_ARTICLES)
    archive.append_table(curate_news(raw), table)
    return spark.read.schema(CURATED_NEWS).parquet(table)


def validate_rate_ticks_tables(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Validate every price message, writing ``ok`` rows to the valid table and
    all others, with their status, to the quarantine table.  Returns
    ``msg_id, status`` of both tables."""
    out = work_dir or new_work_dir(spark, "rates-validation")
    checked = R.validate_rate_ticks(tables.rate_ticks(spark, root))
    place = F.when(F.col("status") == "ok", "valid").otherwise("quarantine")
    # One write fills both tables: the folders table=valid and table=quarantine.
    archive.append_table(checked.withColumn("table", place), out, partition_cols=["table"])
    return spark.read.parquet(out).select("msg_id", "status")


def validate_feed_responses_tables(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Validate every stored provider response and write the unreadable ones
    (neither ``ok`` nor ``empty``) to the quarantine table.  Returns the status
    of every response."""
    from tickerlens.operators.feeds import validate_feed_responses

    out = work_dir or new_work_dir(spark, "feed-validation")
    checked = validate_feed_responses(tables.feed_responses(spark, root))
    checked.write.mode("overwrite").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    archive.append_table(stored.where(~F.col("status").isin("ok", "empty")), f"{out}/quarantine")
    return stored.select("response_id", "provider", "status", "item_count")


def serving_store_with_retention(spark: SparkSession, root: str, as_of=None, work_dir: str | None = None) -> DataFrame:
    """Merge forecast micro-batches into the serving table (last write wins per
    window end and coin) and store it; then expire forecasts written more than
    a week before ``as_of`` (default: the latest write) by overwriting the
    table with the live rows, so expired rows are gone from storage.
    Returns the table."""
    from tickerlens.operators import serving as V

    out = work_dir or new_work_dir(spark, "serving")
    batches = tables.forecast_batches(spark, root)
    V.merge_latest(batches).write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.parquet(f"{out}/table")
    when = as_of or V.latest_write_time(batches)
    live = stored if when is None else V.apply_retention(stored, when)
    # A table cannot be overwritten while it is read: the live rows are staged first.
    live.write.mode("overwrite").parquet(f"{out}/live")
    spark.read.parquet(f"{out}/live").write.mode("overwrite").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table").select(*V.SERVING_COLUMNS)


def article_sentiment_stream(spark: SparkSession, root: str, work_dir: str | None = None, n: int = 20) -> DataFrame:
    """Majority sentence label of each Bitcoin article, computed as a stream
    over the news table: every micro-batch is labelled once and written, and
    its first ``n`` rows are kept for display.  Returns the labelled rows."""
    from tickerlens.operators import sentiment as S
    from tickerlens.streaming.core import run_batches

    out = work_dir or new_work_dir(spark, "article-sentiment")
    lexicon = S.Lexicon(tables.sentiment_lexicon(spark, root))
    write, show = SJ.folder_writer(f"{out}/labels", lambda news: S.article_sentiment(news, lexicon)), SJ.preview_writer(f"{out}/shown", n)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        show(spark.read.parquet(f"{out}/labels/batch={batch_id}"), batch_id)

    news = table_stream(spark, root, "news_articles", NEWS_ARTICLES, max_bytes_per_trigger=BATCH_BYTES)
    run_batches(news, handle, f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/labels").select("article_id", "text", "timestamp", "sentiment")


def relay_rate_messages(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Copy price messages to another topic as keyless JSON values, with a
    checkpoint.  Returns the topic."""
    from tickerlens.operators.messages import rate_messages
    from tickerlens.streaming.core import run_available

    out = work_dir or new_work_dir(spark, "rate-relay")
    run_available(rate_messages(table_stream(spark, root, "rate_ticks", RATE_TICKS)), f"{out}/topic", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/topic").select("msg_id", "key", "value")


def serving_upsert(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Merge forecast micro-batches, read as a stream, into the serving table."""
    from tickerlens.operators.serving import merge_latest
    from tickerlens.sources.schemas import TABLES

    out = work_dir or new_work_dir(spark, "serving-upsert")
    batches = table_stream(spark, root, "forecast_batches", TABLES["forecast_batches"])
    SJ.run_serving_upsert(spark, batches, f"{out}/table", f"{out}/checkpoint")
    return merge_latest(spark.read.parquet(f"{out}/table"))
