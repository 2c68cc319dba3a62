"""The forecast serving table: last-write-wins merge, retention and error recomputation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.ordered import rolling_last_rows, time_chunk
from tickerlens.sources.schemas import FORECAST_VALUE_COLUMNS

SERVING_KEY = ("end_window", "currency")
SERVING_COLUMNS = ["start_window", "end_window", "currency", *FORECAST_VALUE_COLUMNS, "written_at"]
RETENTION_SECONDS = 604_800


def merge_latest(batches: DataFrame) -> DataFrame:
    """One row per (end_window, currency): the write with the greatest
    ``batch_id``, then ``written_at``.  A replayed batch thus replaces its
    first run.

    ``max_by`` is a partial aggregate, so a key rewritten many times shrinks
    on each map task before the shuffle.
    """
    payload = F.struct(*[F.col(c) for c in SERVING_COLUMNS if c not in SERVING_KEY])
    order = F.struct("batch_id", "written_at")
    won = batches.groupBy(*SERVING_KEY).agg(F.max_by(payload, order).alias("w"))
    return won.select(*[F.col(f"w.{c}") if c not in SERVING_KEY else F.col(c) for c in SERVING_COLUMNS])


def apply_retention(serving: DataFrame, as_of: dt.datetime, ttl_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Rows still alive at ``as_of``: written less than ``ttl_seconds`` before it."""
    ttl = F.make_dt_interval(secs=F.lit(ttl_seconds))
    return serving.where(F.col("written_at") > F.lit(as_of) - ttl)


def latest_write_time(batches: DataFrame) -> dt.datetime | None:
    return batches.agg(F.max("written_at").alias("m")).first()["m"]


def rolling_errors(serving: DataFrame, n: int = 10, chunk_seconds: int = 3600) -> DataFrame:
    """Both models' back-test RMSE over each currency's last ``n`` serving rows.

    Rows whose error is NULL are skipped in the mean but keep their place
    among the ``n``; no error in the frame gives NULL.
    """
    d = serving.select(
        "end_window",
        "currency",
        F.pow(F.col("real_previous_value") - F.col("prediction_previous_value_lr"), 2).alias("e_lr"),
        F.pow(F.col("real_previous_value") - F.col("prediction_previous_value_arf"), 2).alias("e_arf"),
    )
    r = rolling_last_rows(d, ["currency"], ["end_window"], ["e_lr", "e_arf"], n, time_chunk(F.col("end_window"), chunk_seconds))
    return r.select(
        "end_window",
        "currency",
        F.sqrt(F.col("e_lr_sum") / F.col("e_lr_count")).alias("rmse_lr"),
        F.sqrt(F.col("e_arf_sum") / F.col("e_arf_count")).alias("rmse_arf"),
    )
