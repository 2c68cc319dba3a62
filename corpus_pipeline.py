"""Clean a document table for training: quality, near duplicates, benchmark
leaks, credentials, then tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens.llm import decontamination, quality, secrets, simhash, tokenizer
from tickerlens.llm.tables import table
from tickerlens.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.good_documents(docs, table(spark, root, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.without_benchmark(docs, table(spark, root, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the text."""
    return secrets.redact_credentials(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids."""
    return tokenizer.encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("credential scan", redact_credentials),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each written and read again."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
