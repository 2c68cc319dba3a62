"""Landing raw rows by folder, appending to curated tables and exporting files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARK = "\\N"
EXACT_TEXT = {
    "nullValue": NULL_MARK,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def land_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Write rows into one folder per partition value.

    Dynamic partition overwrite replaces exactly the folders present in
    ``df`` (re-landing a day replaces that day) and leaves the others.  A
    NULL partition value lands in Spark's default-partition folder.  Rows are
    rebalanced by folder first, so a small folder gets one file and a large one
    several.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def read_landed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a landed folder with its declared schema, partition columns included."""
    return spark.read.schema(schema).format(fmt).load(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet", partition_cols: Sequence[str] = ()) -> None:
    """Append rows to a columnar table at ``path``, creating it if missing."""
    w = df.write.mode("append").format(fmt)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.save(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text files with a header line.

    ``read_csv`` gives the same rows back: outer spaces, quotes and line breaks
    stay, and NULL is written as ``NULL_MARK``, apart from an empty string.
    """
    df.write.mode("overwrite").options(header=True, **EXACT_TEXT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read delimited text with a header into declared types."""
    return spark.read.schema(schema).options(header=True, sep=sep, mode="PERMISSIVE", multiLine=True, **EXACT_TEXT).csv(path)


def export_delimited(df: DataFrame, path: str, sep: str) -> None:
    """Delimited text with a header and any separator, such as ``;-;``."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_news_export(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";-;") -> DataFrame:
    """Read news exports: delimited text with a header, fields possibly spanning
    lines, into declared types; malformed cells become NULL.  As in the
    exports themselves, an empty field reads as NULL; surrounding white
    space is kept."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


# The Avro file source, named by class so it resolves wherever the Avro
# module's classes are on the classpath (the short name "avro" needs the
# module registered as a package).
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_archive_day(spark: SparkSession, root: str, schema: T.StructType, day: str, fmt: str = "parquet") -> DataFrame:
    """One day of a landed archive; the ``day`` filter prunes to that folder."""
    from pyspark.sql import functions as F

    return read_landed(spark, root, schema, fmt).where(F.col("day") == F.lit(day))


def read_avro_files(spark: SparkSession, root: str, schema: T.StructType, suffix: str = "avro") -> DataFrame:
    """Raw files whose name ends in ``suffix`` below ``root``, read as Avro with a declared schema."""
    return (
        spark.read.schema(schema)
        .format(AVRO_FORMAT)
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
