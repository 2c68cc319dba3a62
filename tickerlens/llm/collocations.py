"""Find words that belong together, by dynamic itemset counting.

Texts are dealt into shards that are scanned in a cycle.  Words are counted
from the first shard on.  A longer phrase becomes active as soon as both of
its subphrases (all but the last word, all but the first) have reached the
threshold, and is then counted in every shard once.  So lengths are counted
side by side, and phrases that cannot be frequent are never counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.bitmaps import BITS, bitmap, bucket
from tickerlens.llm.tables import table
from tickerlens.llm.words import BASE, blocks, split_words
from tickerlens.session import materialize, new_work_dir

#: Longest phrase in words, and least number of occurrences.
LONGEST, LEAST = 3, 10
#: Phrases reported per language.
REPORTED = 2000
#: A phrase is dropped if a longer one around it has this share of its occurrences, in hundredths.
ABSORBED = 50
#: Parts of the texts that are scanned one after another.
SHARDS = 2
#: Bytes of text counted at once; frequent phrases leave a task once for each block.
BLOCK_BYTES = 8 << 20
#: Step at which a phrase that is not frequent yet becomes active.
NEVER = 255
NO_LANGUAGE = "und"
BLANKS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
#: Bytes of all texts for each part of the phrases; one task adds up a part of a language and size at once.
PART_BYTES = 16 << 20
#: Phrases travel many to a row: joined by line ends, which no phrase holds, with the number of occurrences of each.
KEY = ["size", "lang", "last", "part"]
COUNTS = "size int, lang string, last int, part int, phrases string, n array<long>"


def _language(lang: str) -> np.uint64:
    """Tells apart the hashes of the same word in different languages."""
    return np.uint64(xxhash.xxh64_intdigest(lang))


def _count(
    texts: pa.Array, lang: str, step: int, since: np.ndarray, shards: int, longest: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases of one language that are counted in this step.

    ``since`` tells from which step on a phrase is frequent, by its bit;
    ``last`` is the step that completes its own cycle.  A row of size zero
    counts all words.
    """
    words = split_words(texts, BLANKS, BREAKS, lower=True)
    if not len(words.codes):
        return

    def rows(size: int, at: np.ndarray, n: np.ndarray, start: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """The phrases at the places ``at``, a row for each part and first step."""
        group = start * parts + ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(group)
        held, cuts = np.unique(group[order], return_index=True)
        cuts = pa.array(np.append(cuts, len(order)).astype(np.int32))
        spelled = [words.distinct.take(pa.array(words.codes[at[order] + k])) for k in range(size)] or [pa.array([b""])]
        phrases = pa.ListArray.from_arrays(cuts, pc.binary_join_element_wise(*spelled, b" "))
        columns = {
            "size": pa.array(np.full(len(held), size, np.int32)),
            "lang": pa.array([lang] * len(held), pa.string()),
            "last": pa.array((held // parts + shards - 1).astype(np.int32)),
            "part": pa.array((held % parts).astype(np.int32)),
            "phrases": pc.binary_join(phrases, b"\n").cast(pa.string()),
            "n": pa.ListArray.from_arrays(cuts, pa.array(n[order])),
        }
        return pa.RecordBatch.from_pydict(columns)

    def examples(ids: np.ndarray, distinct: int) -> np.ndarray:
        """A place of each id."""
        places = np.zeros(distinct, np.int64)
        places[ids] = np.arange(len(ids))
        return places

    # Places, ids, hashes and first steps of the phrases one word shorter.
    at, ids, distinct = np.arange(len(words.codes)), words.codes, len(words.distinct)
    single = hashes = words.hashes() ^ _language(lang)
    began = np.zeros(len(at), np.int64)
    if step < shards:
        example = examples(ids, distinct)
        yield rows(1, example, np.bincount(ids), began[example], hashes[example])
        yield rows(0, at[:1], np.array([len(at)]), began[:1], np.zeros(1, np.uint64))

    for size in range(2, longest + 1):
        # Phrases can share a bit, so it may tell of a step before the parts themselves were counted.
        start = np.maximum(since[bucket(hashes)], began)
        start = np.maximum(start[:-1], start[1:])
        follows = (at[1:] == at[:-1] + 1) & (start <= step)
        if size == 2:
            follows &= words.joined[:-1]
        if size == longest:
            follows &= start + shards > step
        here = np.flatnonzero(follows)
        if not len(here):
            return
        coded = pa.array(ids[here] * distinct + ids[here + 1]).dictionary_encode()
        ids, distinct = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
        at, began = at[here], start[here]
        hashes = hashes[here] * BASE + single[at + size - 1]
        example = examples(ids, distinct)
        counted = began[example] + shards > step
        example = example[counted]
        if len(example):
            yield rows(size, at[example], np.bincount(ids)[counted], began[example], hashes[example])


def _add_up(rows: pa.Table, step: int, least: int, longest: int) -> pa.Table:
    """All counts of one part in one row, with the ``bits`` of the phrases that are frequent and can grow.

    Complete phrases below the threshold are dropped.
    """
    size, lang, last = (rows[name][0].as_py() for name in ("size", "lang", "last"))
    each = {"phrase": pc.list_flatten(pc.split_pattern(rows["phrases"], "\n")), "n": pc.list_flatten(rows["n"])}
    counts = pa.table(each).group_by("phrase", use_threads=False).aggregate([("n", "sum")]).combine_chunks()
    frequent = counts.filter(pc.greater_equal(counts["n_sum"], least))
    if size and last == step:
        counts = frequent
    bits = np.zeros(0, np.int32)
    if 0 < size < longest and len(frequent):
        single = split_words(pa.concat_arrays(frequent["phrase"].chunks), BLANKS).hashes() ^ _language(lang)
        bits = bucket(reduce(lambda hashes, word: hashes * BASE + word, single.reshape(-1, size).T))

    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    phrases, n = (pa.concat_arrays(counts[name].chunks or [pa.array([], counts[name].type)]) for name in ("phrase", "n_sum"))
    merged = rows.select(KEY).slice(0, 1).append_column("phrases", pc.binary_join(whole(phrases), "\n"))
    merged = merged.append_column("n", whole(n)).append_column("bits", whole(pa.array(bits)))
    return merged if len(n) else merged.slice(1)


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, shards: int = SHARDS) -> DataFrame:
    """``size, lang, phrase, n`` of every phrase of up to ``longest`` words that
    occurs ``least`` times or more in the texts of a language.

    Phrases lie within pieces between punctuation marks or line ends; A to Z
    count as small letters.  A row of size zero holds the number of all words
    of a language.  NULL languages are one of their own; NULL and empty texts,
    and empty tables, have no phrases.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "phrase-shards")
    dealt = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text", (F.monotonically_increasing_id() % shards).alias("shard"))
    dealt.write.partitionBy("shard").parquet(path)
    texts = spark.read.schema("lang string, text string, shard int").parquet(path)
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    since = np.full(BITS, NEVER, np.uint8)
    running, done = None, []
    step, end = 0, shards
    while step < end:
        shared = spark.sparkContext.broadcast(since)

        def count(batches: Iterator[pa.RecordBatch], step: int = step, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch["lang"].unique().to_pylist():
                    own = batch["text"].filter(pc.equal(batch["lang"], lang))
                    for block in blocks(own, BLOCK_BYTES):
                        yield from _count(own[block], lang, step, shared.value, shards, longest, parts)

        counts = texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(count, COUNTS)
        if running is not None:
            counts = counts.unionByName(running.where(F.col("last") >= step).drop("bits"))
        summed = counts.groupBy(*KEY).applyInArrow(lambda rows: _add_up(rows, step, least, longest), f"{COUNTS}, bits array<int>")
        running = materialize(summed, "phrase-counts")
        each = F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("n"))
        done.append(running.where(F.col("last") == step).select("size", "lang", F.inline(each)))
        step += 1
        fresh = bitmap(running.select(F.explode("bits").alias("bit")), F.col("bit")) & (since == NEVER)
        if fresh.any():
            since[fresh] = step
            end = step + shards
        shared.destroy()
    return reduce(DataFrame.unionAll, done)


def collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, reported: int = REPORTED, absorbed: int = ABSORBED
) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences is cut in two, with ``l`` and ``r``
    occurrences of its parts, where ``a * a / (l * r)`` is least; ``score`` is
    that share in millionths, rounded down, and ties go to the first cut.
    Phrases that mostly stand inside a longer one are left out.  Equal scores
    are ordered by ``a``, then by phrase.
    """
    counts = materialize(phrase_counts(docs, longest, least), "frequent-phrases")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    parts = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))

    part = lambda first, size: F.array_join(F.slice("words", first, size), " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.withColumnsRenamed({"part": side, "part_n": name}), ["lang", side])
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("over", exact("a") * exact("a") * F.lit(1_000_000)).withColumn("under", exact("l") * exact("r"))
    best = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(best.alias("best")).select("lang", "phrase", "a", "best.*")

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda first: part(first, size)),
        )
    )
    around = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * absorbed)
    )
    totals = F.broadcast(counts.where("size = 0").select("lang", F.col("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(table(spark, root, "documents"))
