"""Inventory of landed archive files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every data file below ``root`` with its folder, size and modification time.

    Reads file metadata only: the ``content`` column is never selected, so
    no file is opened.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    folder = F.regexp_extract("path", r"^(.*)/[^/]+$", 1)
    return files.select("path", folder.alias("folder"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def inventory(files: DataFrame) -> DataFrame:
    """Every file, with the number of files, total bytes and newest modification time of its folder."""
    folder = Window.partitionBy("folder")
    return files.select(
        "*",
        F.count(F.lit(1)).over(folder).alias("file_count"),
        F.sum("size_bytes").over(folder).alias("total_bytes"),
        F.max("modified_at").over(folder).alias("newest_modified_at"),
    )


def newest_landing(files: DataFrame, folder_suffix: str) -> DataFrame:
    """The last listed file (greatest path) of the folder ending in ``folder_suffix``."""
    return (
        files.where(F.col("folder").endswith(folder_suffix))
        .groupBy("folder")
        .agg(F.max_by(F.struct("path", "size_bytes", "modified_at"), "path").alias("f"))
        .select("folder", "f.path", "f.size_bytes", "f.modified_at")
    )
