"""Sources and message encodings: Avro archive, one-day reads, JSON decoding."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from tickerlens.plans.archive import LANDED_TICKS, land_rate_ticks
from tickerlens.sources import archive, tables
from tickerlens.sources.schemas import RATE_TICKS


def test_avro_archive_round_trip(spark, small_dir, scratch):
    ticks = tables.rate_ticks(spark, small_dir)
    ticks.write.format(archive.AVRO_FORMAT).save(f"{scratch}/raw")
    back = archive.read_avro_files(spark, f"{scratch}/raw", RATE_TICKS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ticks.collect()))


def test_read_one_landed_day(spark, small_dir, scratch):
    ticks = tables.rate_ticks(spark, small_dir)
    land_rate_ticks(ticks, scratch)
    day = ticks.select(F.date_format(F.timestamp_millis("timestamp"), "yyyy-MM-dd").alias("d")).where("d is not null").first().d
    one = archive.read_archive_day(spark, scratch, LANDED_TICKS, day)
    want = ticks.where(F.date_format(F.timestamp_millis("timestamp"), "yyyy-MM-dd") == day).count()
    assert one.count() == want
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().executedPlan().toString()


def test_csv_export_gives_the_same_text_back(spark, scratch):
    from tickerlens.sources import archive

    rows = [(1, "  outer "), (2, ""), (3, None), (4, 'a "quoted", word'), (5, "two\nlines")]
    df = spark.createDataFrame(rows, "n int, text string")
    archive.export_csv(df, f"{scratch}/csv")
    assert sorted(tuple(r) for r in archive.read_csv(spark, f"{scratch}/csv", df.schema).collect()) == rows
