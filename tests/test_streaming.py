"""Streaming jobs give the batch answer, resume from checkpoints and never repeat rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tests.crosscheck import canon
from tickerlens.operators.rates import curate_rates, usable_ticks
from tickerlens.operators.serving import merge_latest
from tickerlens.plans import archive as A
from tickerlens.sources import tables
from tickerlens.streaming import jobs as SJ


def _bag(df):
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def _rounds(df, k=3):
    lo, hi = df.agg(F.min("msg_id"), F.max("msg_id")).first()
    step = (hi - lo) // k + 1
    return [df.where((F.col("msg_id") >= lo + i * step) & (F.col("msg_id") < lo + (i + 1) * step)) for i in range(k)]


def test_incremental_load_in_rounds_equals_full_curation(spark, small_dir, scratch):
    ticks = tables.rate_ticks(spark, small_dir)
    land, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    counts = []
    for part in _rounds(ticks):
        part.withColumn("day", F.date_format(F.timestamp_millis("timestamp"), "yyyy-MM-dd")).write.mode("append").partitionBy("day").parquet(land)
        SJ.run_incremental_rates_load(spark, land, table, ck)
        counts.append(spark.read.parquet(table).count())
    SJ.run_incremental_rates_load(spark, land, table, ck)
    assert spark.read.parquet(table).count() == counts[-1]
    assert counts[0] <= counts[1] <= counts[2]
    assert _bag(spark.read.schema(A.CURATED_RATES).parquet(table)) == _bag(curate_rates(ticks))


def test_news_replay_delivers_every_row_once(spark, small_dir, scratch):
    news = tables.news_articles(spark, small_dir)
    A.land_news(news, f"{scratch}/archive")
    A.replay_news_archive(spark, f"{scratch}/archive", f"{scratch}/out", f"{scratch}/ck", files_per_trigger=2)
    got = A.replay_news_archive(spark, f"{scratch}/archive", f"{scratch}/out", f"{scratch}/ck", files_per_trigger=2)
    assert _bag(got) == _bag(news)


def test_serving_writer_replay_leaves_no_extra_rows(spark, scratch):
    table = f"{scratch}/serving"
    handler = SJ.serving_writer(table)
    t = dt.datetime(2025, 2, 1)
    batch1 = spark.createDataFrame([(t, t + dt.timedelta(seconds=110), "BTC", 1.0)], "start_window timestamp, end_window timestamp, currency string, prediction_lr double")
    batch2 = batch1.withColumn("prediction_lr", F.lit(2.0))
    cols = ["prediction_arf", "rolling_rmse_arf", "rolling_rmse_lr", "real_previous_value", "prediction_previous_value_lr", "prediction_previous_value_arf"]
    batch1, batch2 = [b.select("*", *[F.lit(None).cast("double").alias(c) for c in cols]) for b in (batch1, batch2)]
    handler(batch1, 1)
    handler(batch2, 2)
    handler(batch2.withColumn("prediction_lr", F.lit(3.0)), 2)
    stored = spark.read.parquet(table)
    assert stored.count() == 2
    merged = merge_latest(stored).collect()
    assert len(merged) == 1 and merged[0].prediction_lr == 3.0


def test_archive_by_day_round_trip(spark, small_dir, scratch):
    counts = A.archive_rates_by_day(spark, small_dir, work_dir=f"{scratch}/a")
    ticks = tables.rate_ticks(spark, small_dir)
    assert sum(r.row_count for r in counts.collect()) == ticks.count()
    landed = spark.read.schema(A.LANDED_TICKS).parquet(f"{scratch}/a").drop("day")
    assert _bag(landed) == _bag(ticks)
    A.land_rate_ticks(ticks.limit(0), f"{scratch}/a")
    A.land_rate_ticks(ticks, f"{scratch}/a")
    assert spark.read.parquet(f"{scratch}/a").count() == ticks.count()
    assert os.path.isdir(f"{scratch}/a")


def test_csv_export_round_trip(spark, small_dir, scratch):
    back = A.export_rates_csv(spark, small_dir, work_dir=f"{scratch}/csv")
    assert _bag(back) == _bag(curate_rates(tables.rate_ticks(spark, small_dir)))


def test_landing_inventory_matches_the_file_system(spark, small_dir, scratch):
    A.land_rate_ticks(tables.rate_ticks(spark, small_dir), f"{scratch}/crypto_rates")
    A.land_news(tables.news_articles(spark, small_dir), f"{scratch}/news")
    inv = A.landing_inventory(spark, scratch).collect()
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(scratch) for f in fs if f[0] not in "._"]
    assert sorted(r.path.replace("file:", "") for r in inv) == sorted(files)
    assert sum(r.size_bytes for r in inv) == sum(os.path.getsize(f) for f in files)
    folders = {r.folder: r.file_count for r in inv}
    assert sum(folders.values()) == len(files)


def test_newest_landing_is_the_last_listed_file(spark, small_dir, scratch):
    A.land_rate_ticks(tables.rate_ticks(spark, small_dir), scratch)
    got = A.newest_landing(spark, scratch).collect()
    assert len(got) == 1
    folder = got[0].folder.replace("file:", "")
    names = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert got[0].path.endswith("/" + names[-1])


def test_rate_relay_stream_publishes_each_message_once(spark, small_dir, scratch):
    from tickerlens.operators.messages import rate_messages

    ticks = tables.rate_ticks(spark, small_dir)
    ticks.write.parquet(f"{scratch}/land/r=1")
    SJ.run_rate_relay(spark, f"{scratch}/land", f"{scratch}/topic", f"{scratch}/ck")
    SJ.run_rate_relay(spark, f"{scratch}/land", f"{scratch}/topic", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/topic")
    assert _bag(got) == _bag(rate_messages(ticks))


def test_preview_keeps_at_most_n_rows_of_each_batch(spark, small_dir, scratch):
    import json as _json

    got = A.preview_batches(spark, small_dir, n=7, work_dir=scratch).collect()
    per = Counter((r.source, r.batch_id) for r in got)
    assert per and all(v <= 7 for v in per.values())
    ids = {r.msg_id for r in tables.rate_ticks(spark, small_dir).select("msg_id").collect()}
    assert all(_json.loads(r.row)["msg_id"] in ids for r in got if r.source == "rate_ticks")


def test_sentiment_messages_parse_back(spark, small_dir):
    from tickerlens.plans import news as N
    from tickerlens.streaming.jobs import SENTIMENT_MESSAGE

    msgs = N.sentiment_messages(spark, small_dir)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    back = msgs.select(F.from_json("value", SENTIMENT_MESSAGE).alias("m")).select(
        F.col("m.window.start").alias("window_start"), F.col("m.window.end").alias("window_end"), F.col("m.avg_sentiment").alias("avg_sentiment")
    )
    assert _bag(back) == _bag(N.sentiment_index(spark, small_dir))
    assert all(r.value.count('"start":"') == 1 and r.value.split('"start":"')[1][23] == "Z" for r in msgs.collect())


def test_archive_curation_equals_direct_curation(spark, small_dir, scratch):
    from tickerlens.operators.news import curate_news

    ticks = tables.rate_ticks(spark, small_dir)
    A.land_rate_ticks(ticks, f"{scratch}/raw")
    first = _bag(A.curate_rates_archive(spark, f"{scratch}/raw", f"{scratch}/cryptorates"))
    again = _bag(A.curate_rates_archive(spark, f"{scratch}/raw", f"{scratch}/cryptorates"))
    assert first == again == _bag(curate_rates(ticks))
    news = tables.news_articles(spark, small_dir)
    A.land_news(news, f"{scratch}/news")
    assert _bag(A.curate_news_archive(spark, f"{scratch}/news", f"{scratch}/cryptonews")) == _bag(curate_news(news))
