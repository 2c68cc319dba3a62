"""Labelled documents to learn from, and the split that tests what was learnt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text, target`` of at most ``rows`` labelled documents, chosen by a hash of their ids.

    Held-out documents, NULL ids and NULL labels are left out.
    """
    chosen = (
        labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("target"))
        .orderBy(F.xxhash64("doc_id"), "target")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
