"""Read the raw tables from a folder of Parquet files, schema declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    Declaring the schema skips inference and makes a drifted file fail
    loudly instead of silently changing column types.  Column pruning and
    filter pushdown still reach the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def rate_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_ticks")


def rate_polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_polls")


def news_articles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_articles")


def feed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses")


def web_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "web_pages")


def forecast_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "forecast_batches")


def sentiment_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_lexicon")


def asset_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "asset_catalog")
