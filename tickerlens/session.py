"""Session helpers: UTC time handling and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All jobs read and write times in UTC; fix the session time zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that land files, keep streaming checkpoints or cut lineage write
    below this folder, which must be visible to every executor (HDFS, S3,
    a shared mount).  It is never a machine-local temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder "
            "before running jobs that write files"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root, unique to this run."""
    return f"{shared_root(spark)}/tickerlens/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet below the shared root and read it back.

    Cuts the lineage of a result that several later branches reuse, so the
    branches neither recompute it nor rescan its inputs, and a lost executor
    only recomputes from this table.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
