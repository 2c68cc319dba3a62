"""Remove passages that occur more than once, by repeated-phrase automata.

Three steps find them.  First, every window of words is represented by the
least hash of its short grams; only windows whose gram occurs at several places
can recur.  Second, the windows left are counted by hash, which confirms the
recurring ones.  Third, documents are dealt into shards of bounded size: each
shard compiles its recurring passages into Aho-Corasick automata and streams
all of its documents through them, which locates every occurrence, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.bitmaps import BITS, bitmap, bucket
from tickerlens.llm.tables import ROW, table, with_row_key
from tickerlens.llm.words import Words, blocks, rolling, split_words

#: Consecutive words that make a passage.
WINDOW = 35
#: Words of a gram.  Shorter ones recur by chance, longer ones leave fewer to choose from.
GRAM = 10
#: Text of a shard, and words compiled into one automaton (about 100 bytes each).
SHARD_BYTES, AUTOMATON_WORDS = 4 << 20, 250_000
BLANKS = b" \t\n\v\f\r"


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbours."""
    done, width = values, 1
    while width < size:
        step = min(width, size - width)
        done = pick(done[:-step], done[step:])
        width += step
    return done


def _windows(words: Words, window: int) -> np.ndarray:
    """True for each word that starts a window within its text."""
    return words.text[: len(words.text) - window + 1] == words.text[window - 1 :]


def _least_grams(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams, and the least one in each window."""
    gram = min(GRAM, window)
    grams = rolling(hashes, gram)
    return grams, _sliding(grams, window - gram + 1, np.minimum)


def _anchors(texts: pa.Array, window: int) -> np.ndarray:
    """One hash for each place whose gram is the least of a window."""
    words = split_words(texts, BLANKS)
    if len(words.codes) < window:
        return np.zeros(0, np.uint64)
    grams, least = _least_grams(words, words.hashes(), window)
    around = len(grams) - len(least)
    # A gram is the least of a window if it equals the greatest of the least grams of all windows around it.
    edge = np.zeros(around, np.uint64)
    greatest = _sliding(np.concatenate([edge, np.where(_windows(words, window), least, np.uint64(0)), edge]), around + 1, np.maximum)
    return grams[grams == greatest]


def _candidates(texts: pa.Array, recurring: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window that can recur, and the number of its text."""
    words = split_words(texts, BLANKS)
    if len(words.codes) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = words.hashes()
    at = np.flatnonzero(_windows(words, window) & recurring[bucket(_least_grams(words, hashes, window)[1])])
    return rolling(hashes, window)[at], words.text[at]


def _covered(words: Words, confirmed: np.ndarray, window: int) -> np.ndarray:
    """True for each word inside a recurring passage."""
    count = len(words.codes)
    change = np.zeros(count + 1, np.int64)
    if count < window or not len(confirmed):
        return change[:-1] > 0
    recurs = _windows(words, window) & np.isin(rolling(words.hashes(), window), confirmed)
    # Neighbouring windows of one text form a passage.  A long one is compiled in overlapping pieces.
    edges = np.flatnonzero(np.diff(np.concatenate([[False], recurs, [False]]).astype(np.int8)))
    spans = [
        (start, min(start + AUTOMATON_WORDS, last) + window - 1)
        for first, last in edges.reshape(-1, 2).tolist()
        for start in range(first, last, AUTOMATON_WORDS)
    ]
    codes = words.codes + 1
    stream = np.insert(codes, np.flatnonzero(np.diff(words.text)) + 1, 0)  # zeros keep texts apart
    place = np.flatnonzero(stream)
    origin = np.zeros(len(stream), np.int64)
    origin[place] = np.arange(count)
    stream = tuple(stream.tolist())
    while spans:
        automaton, size = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE), 0
        while spans and size < AUTOMATON_WORDS:
            start, end = spans.pop()
            automaton.add_word(tuple(codes[start:end].tolist()), end - start)
            size += end - start
        automaton.make_automaton()
        found = np.array(list(automaton.iter(stream)), np.int64).reshape(-1, 2)
        ends = origin[found[:, 0]] + 1
        np.add.at(change, ends - found[:, 1], 1)
        np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def without_repeats(docs: DataFrame, keys: list[str], window: int = WINDOW) -> DataFrame:
    """One row per document: ``keys``, ``n_words``, ``n_removed`` and ``kept``.

    Every word is removed that lies in ``window`` (two or more) consecutive words which also
    start at another place, in the same document or another one; ``kept`` are
    the other words, joined by single spaces.  Copies remove each other, so no
    occurrence is spared.  NULL and empty texts have no words, and an empty
    table gives no rows.  Windows are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = with_row_key(docs.select(*keys, "text"))
    docs = docs.select(*keys, "text", F.pmod(F.xxhash64(*ROW), F.lit(size // SHARD_BYTES + 1)).cast("int").alias("shard"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(_anchors(batch["text"][block], window).view(np.int64))], ["hash"])

    counted = docs.select("text").mapInArrow(anchors, "hash long").groupBy("hash").count().where("count > 1")
    recurring = spark.sparkContext.broadcast(bitmap(counted, F.col("hash").bitwiseAND(F.lit(BITS - 1))))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                hashes, text = _candidates(batch["text"][block], recurring.value, window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch["shard"][block].take(pa.array(text))], ["hash", "shard"]
                )

    windows = docs.select("text", "shard").mapInArrow(candidates, "hash long, shard int")
    confirmed = windows.groupBy("hash").agg(F.count("*").alias("n"), F.collect_set("shard").alias("shards")).where("n > 1")
    confirmed = confirmed.select(F.explode("shards").alias("shard"), "hash")

    def clean(texts: pa.Table, recurring: pa.Table) -> pa.Table:
        words = split_words(texts["text"].combine_chunks(), BLANKS)
        removed = _covered(words, recurring["hash"].to_numpy().view(np.uint64), window)
        total = np.bincount(words.text, minlength=len(texts))
        left = np.bincount(words.text[~removed], minlength=len(texts))
        kept = words.distinct.take(pa.array(words.codes[~removed]))
        kept = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(left)), pa.int32()), kept), b" ")
        results = {"n_words": pa.array(total), "n_removed": pa.array(total - left), "kept": kept.cast(pa.string())}
        return pa.table({**{k: texts[k] for k in keys}, **results})

    kinds = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.groupby("shard").cogroup(confirmed.groupby("shard")).applyInArrow(clean, f"{kinds}, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in recurring passages, and a digest of the rest."""
    cleaned = without_repeats(table(spark, root, "documents"), ["doc_id"])
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
