"""Find benchmark passages in documents by winnowing.

Both sides are hashed in grams of half a window.  In every window of words the
smallest gram hash is kept as a fingerprint, so two texts that share a whole
window also share a fingerprint.  Fingerprints are joined, and each hit is
extended to the windows around it that agree word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.tables import ROW, ascii_lower, let, table, with_row_key, without_rows
from tickerlens.session import materialize

#: Consecutive words that make a leak.
WINDOW = 10
#: Stored benchmark fingerprints up to this size are broadcast; beyond it both
#: sides are shuffled by fingerprint.
BROADCAST_BYTES = 32 << 20
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _hashes(size: int, source: Column) -> Column:
    """Hash of the ``size`` neighbours starting at each place of an array."""
    return let(
        source,
        lambda values: F.transform(
            F.slice(values, 1, F.greatest(F.size(values) - size + 1, F.lit(0))),
            lambda x, i: F.xxhash64(x, *(F.get(values, i + j) for j in range(1, size))),
        ),
    )


def _winnowed(grams: Column, gram: int, window: int) -> Column:
    """The least gram hash of every window: ``print``, the place of the first
    window that can hold it, and the hashes of all windows that can.

    With grams of at least half a window, the two grams at a window's ends cover
    all of its words, so their hashes together stand for the window's text.
    """
    reach = window - gram  # grams in a window, less one

    def chosen(grams: Column, inner: Column, least: Column) -> Column:
        def is_least(x: Column) -> Column:
            tests = (F.coalesce(x["print"] == F.get(least, x["first"] + j), F.lit(False)) for j in range(reach, -1, -1))
            return reduce(lambda a, b: a | b, tests)

        window_hash = lambda i: F.when(
            (i >= 0) & (i < F.size(inner)), F.xxhash64(F.get(grams, i), F.get(grams, i + reach))
        )
        places = F.transform(grams, lambda g, i: F.struct(g.alias("print"), (i - reach).alias("first")))
        return F.transform(
            F.filter(places, is_least),
            lambda x: F.struct(
                x["print"], x["first"], F.array(*(window_hash(x["first"] + j) for j in range(reach + 1))).alias("windows")
            ),
        )

    def least(grams: Column, inner: Column) -> Column:
        return F.transform(inner, lambda g, i: F.least(g, *(F.get(grams, i + j) for j in range(1, reach + 1))))

    return let(
        grams,
        lambda g: let(
            F.slice(g, 1, F.greatest(F.size(g) - reach, F.lit(0))),
            lambda inner: let(least(g, inner), lambda low: chosen(g, inner, low)),
        ),
    )


def _fingerprinted(texts: DataFrame, window: int) -> DataFrame:
    """Add the words' ``hashes`` and the winnowed ``fingerprints`` of ``words``."""
    gram = (window + 1) // 2
    texts = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return texts.withColumn("fingerprints", _winnowed(_hashes(gram, F.col("hashes")), gram, window))


def _whole(length: int) -> Column:
    """Each run of ``length`` words as a fingerprint of its own, for items shorter than a window."""
    salted = F.transform(_hashes(length, F.col("hashes")), lambda h: F.xxhash64(h, F.lit(length)))
    return F.transform(salted, lambda h, i: F.struct(h.alias("print"), i.alias("first"), F.array(h).alias("windows")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keys: list[str], window: int = WINDOW) -> DataFrame:
    """One row per document: ``keys``, ``n_words``, ``hits`` and ``items``.

    ``hits`` holds the places (from zero) of all words inside an occurrence of
    ``window`` (two or more) consecutive words of a benchmark item; an item with
    fewer words counts as one window.  ``items`` are the ids, as strings in order, of the
    items that occur.  ``keys`` name a document row.  NULL and empty texts have
    no words and no hits; items without an id are found but not listed.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    items = _fingerprinted(benchmark.select("item_id", words_of(F.col("text")).alias("words")), window)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window))).where("length > 0")
    lengths = [r[0] for r in items.where(F.col("length") < window).select("length").distinct().collect()]
    own = reduce(lambda e, n: e.when(F.col("length") == n, _whole(n)), lengths, F.when(F.lit(False), F.col("fingerprints")))
    prints = materialize(
        items.select("item_id", "length", F.inline(own.otherwise(F.col("fingerprints")))).select(
            "item_id", "length", "print", F.col("windows").alias("item_windows")
        ),
        "benchmark-fingerprints",
    )
    # 8 bytes for each of the windows around a print, and as much again for the rest.
    if prints.count() * (window + 8) * 8 <= BROADCAST_BYTES:
        prints = F.broadcast(prints)

    words = docs.select(*keys, words_of(F.col("text")).alias("words"))
    found = _fingerprinted(words, window).withColumn("n_words", F.size("words").cast("long"))
    # One more row for each document keeps those without hits.
    itself = F.array(F.struct(F.xxhash64(*keys).alias("print"), F.lit(0).alias("first"), F.array().cast("array<bigint>").alias("windows")))
    found = found.select(*keys, "n_words", F.inline(F.concat(itself, "fingerprints", *(_whole(n) for n in lengths))))

    places = F.sequence(F.lit(0), F.size("windows") - 1)
    same = F.filter(places, lambda j: F.get("windows", j) == F.get("item_windows", j))
    hits = F.when(F.size("windows") > 0, F.transform(same, lambda j: F.struct((F.col("first") + j).alias("at"), "length")))
    hits = F.when(F.size(hits) > 0, hits)
    joined = (
        found.join(prints, "print", "left")
        .where((F.size("windows") == 0) | F.col("item_windows").isNotNull())
        .select(*keys, "n_words", hits.alias("hits"), "item_id")
    )
    covered = F.flatten(F.transform(F.array_distinct(F.flatten("hits")), lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1)))
    return (
        joined.groupBy(*keys, "n_words")
        .agg(
            F.collect_set("hits").alias("hits"),
            F.collect_set(F.when(F.col("hits").isNotNull(), F.col("item_id").cast("string"))).alias("items"),
        )
        .select(*keys, "n_words", F.array_distinct(covered).alias("hits"), F.sort_array("items").alias("items"))
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` less the documents that hold a window of a benchmark item."""
    docs = with_row_key(docs)
    return without_rows(docs, benchmark_hits(docs, benchmark, ROW).where(F.size("hits") > 0))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    docs = table(spark, root, "documents").withColumn("_row", F.monotonically_increasing_id())
    hits = benchmark_hits(docs, table(spark, root, "benchmark"), ["_row", "doc_id"])
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
