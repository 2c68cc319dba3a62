"""Near-duplicate documents by SimHash.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
at most four bits apart agree in at least four of their eight bytes, so an
inverted index on four byte positions and their values brings each such pair
together; shared bytes are tallied, and the bit distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickerlens.llm.components import connected_components
from tickerlens.llm.tables import ROW, table, with_row_key, without_rows
from tickerlens.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Shingles hashed at once, so that a very long text needs little memory.
BLOCK = 1 << 16


def _fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for _ in range(0, count, BLOCK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, BLOCK)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


@F.pandas_udf(LongType())
def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The SimHash of each text as a signed 64-bit number; zero for texts without words."""
    for batch in texts:
        yield batch.map(_fingerprint, na_action=None).astype("int64")


def _shared_bytes(a: Column, b: Column) -> Column:
    """Bit q is set where byte q of both fingerprints is the same."""
    differing = a.bitwiseXOR(b)
    return sum(
        (F.when(F.shiftrightunsigned(differing, 8 * q).bitwiseAND(F.lit(255)) == 0, F.lit(1 << q)).otherwise(F.lit(0)) for q in range(8)),
        F.lit(0),
    )


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``print``) at most ``MAX_BITS`` bits apart, each once."""
    least = 8 - MAX_BITS  # bytes that a pair is sure to share
    masks = [(sum(1 << q for q in c), sum(255 << 8 * q for q in c)) for c in combinations(range(8), least)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    index = prints.select(
        "print",
        F.explode(F.array(*(F.struct(F.lit(p).alias("places"), F.col("print").bitwiseAND(F.lit(signed(m))).alias("bytes")) for p, m in masks))).alias("key"),
    ).select("print", "key.places", "key.bytes")
    # The index has a row for every key of a fingerprint.  Spark judges it by the fingerprints alone
    # and would broadcast it, so the shuffled join is asked for.
    a, b = index.alias("a"), index.hint("merge").alias("b")
    shared = _shared_bytes(F.col("a.print"), F.col("b.print"))
    # A pair that shares more bytes meets under several keys; only its lowest shared places count.
    highest = {p: p.bit_length() for p, _ in masks}
    below = F.element_at(F.create_map(*(F.lit(x) for p in highest for x in (p, (1 << highest[p]) - 1))), F.col("a.places"))
    return a.join(b, ["places", "bytes"]).where(
        (F.col("a.print") < F.col("b.print"))
        & (F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= MAX_BITS)
        & (F.bit_count(shared) >= least)
        & (shared.bitwiseAND(below) == F.col("a.places"))
    ).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))


def near_duplicate_groups(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per document: ``keys``, ``doc_id``, ``print``, ``root`` and ``component_id``.

    ``root`` is the component's least fingerprint and tells components apart.
    ``component_id`` is its smallest ``doc_id``, which can be NULL or occur in
    several components when ids are missing or repeat.  NULL and empty texts
    have fingerprint zero and are linked like any other.  Copies share a
    fingerprint, so only distinct fingerprints are compared.

    Joins with a row for every document or component ask for a shuffle: Spark
    judges them by the compressed size of stored columns and would send
    documents' keys through its driver.  The smaller side is stored first, so
    that a group of very many copies can be split between tasks.
    """
    columns = list(dict.fromkeys([*keys, "doc_id"]))
    prints = materialize(docs.select(*columns, fingerprint("text").alias("print")), "fingerprints")
    roots = connected_components(near_fingerprints(prints.select("print").distinct()))
    roots = roots.withColumnRenamed("node", "print").hint("merge")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    names = materialize(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")), "component-names")
    return rooted.join(names.hint("merge"), "root").select(*columns, "print", "root", "component_id")


def later_copies(groups: DataFrame) -> DataFrame:
    """The rows of ``groups`` (with row keys) but one of each component: the one with the smallest ``doc_id``."""
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW)).alias("first"), F.count("*").alias("rows")
    )
    first = materialize(first.where("rows > 1").select("root", "first"), "first-copies")
    return groups.join(first.hint("merge"), "root").where(
        (F.col(ROW[0]) != F.col(f"first.{ROW[0]}")) | (F.col(ROW[1]) != F.col(f"first.{ROW[1]}"))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest ``doc_id``."""
    docs = with_row_key(docs)
    groups = materialize(near_duplicate_groups(docs, ROW), "near-duplicates")
    return without_rows(docs, later_copies(groups))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = near_duplicate_groups(table(spark, root, "documents"), ["doc_id"])
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
