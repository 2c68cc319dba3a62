"""Deal documents into shards of near equal size.

Sampled splitters: a size-weighted sample of text hashes gives quantile
boundaries; records are range-partitioned between them, ranges that turn out
overfull are subdivided, and whole ranges are packed into shards, largest
first.  Equal texts have equal hashes, so copies share a shard unless their
range had to be subdivided.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.tables import table
from tickerlens.session import materialize

#: Ranges between splitters; a power of two.  Their summary is the only thing
#: that one task handles whole.
RANGES = 1024
#: Expected number of sampled keys.
SAMPLE_ROWS = 16 * RANGES
#: A range holding over 1/OVERFULL of a shard's bytes or rows is subdivided.
OVERFULL = 8


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters at or below ``key``, by binary search."""
    values = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    steps, step = [], RANGES // 2
    while step:
        steps.append(step)
        step //= 2
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, jump: F.when(F.get(values, at + jump - 1) <= key, at + jump).otherwise(at),
    )


def _packed(ranges: DataFrame, shards: int) -> DataFrame:
    """Give every range a shard and its first slot there: largest range first,
    each into the shard that holds the fewest bytes so far.

    ``ranges`` has at most ``RANGES + 4 * OVERFULL * shards`` rows or so, however
    many records there are.
    """
    return ranges.agg(
        F.sort_array(F.collect_list(F.struct("bytes", "key_range", "part", "rows")), asc=False).alias("ranges")
    ).selectExpr(
        f"""inline(aggregate(
            ranges,
            named_struct('loads', array_repeat(0L, {shards}), 'slots', array_repeat(0L, {shards}),
                         'placed', cast(array() as array<struct<key_range: int, part: int, shard: int, first_slot: bigint>>)),
            (s, r) -> transform(array(cast(array_position(s.loads, array_min(s.loads)) as int) - 1), shard -> named_struct(
                'loads', transform(s.loads, (x, i) -> if(i = shard, x + r.bytes, x)),
                'slots', transform(s.slots, (x, i) -> if(i = shard, x + r.rows, x)),
                'placed', concat(s.placed, array(named_struct('key_range', r.key_range, 'part', r.part,
                                                              'shard', shard, 'first_slot', s.slots[shard])))))[0],
            s -> s.placed))"""
    )


def shard_by_size(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus one; a NULL text has length zero
    and the checksum of the empty text.  Shards hold near equal numbers of
    bytes, as far as single documents allow.  ``slot`` counts from zero in
    each shard without gaps.  Repeated rows are records of their own.  An
    empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-records",
    )
    total, count = records.agg(F.sum("size"), F.count("*")).first()
    total = total or 0
    sample = records.where(F.rand(7) * total < F.col("size") * SAMPLE_ROWS)
    tiles = sample.select("key", F.ntile(RANGES).over(Window.orderBy("key")).alias("tile"))
    splitters = [r[0] for r in tiles.where("tile > 1").groupBy("tile").agg(F.min("key")).select("min(key)").collect()]

    ranged = records.withColumns(
        {
            "key_range": _range_of(F.col("key"), sorted(set(splitters))),
            "place": F.xxhash64("_metadata.file_path", "_metadata.row_index"),
        }
    )
    share, row_share = max(total // (shards * OVERFULL), 1), max(count // (shards * OVERFULL), 1)
    parts = F.ceil(F.greatest(F.col("bytes") / share, F.col("rows") / row_share)).cast("int")
    overfull = (
        ranged.groupBy("key_range")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .select("key_range", F.when(F.col("rows") > 1, parts).alias("parts"))
        .where("parts > 1")
    )
    # At most 2 * shards * OVERFULL ranges can hold too many bytes or rows, so this side is small.
    divided = ranged.join(F.broadcast(overfull), "key_range", "left").withColumn(
        "part", F.coalesce(F.expr("cast(pmod(place, parts) as int)"), F.lit(0))
    )
    sizes = divided.groupBy("key_range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    in_range = Window.partitionBy("key_range", "part").orderBy("key", "doc_id", "place")
    return divided.join(F.broadcast(_packed(sizes, shards)), ["key_range", "part"]).select(
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        (F.col("first_slot") + F.row_number().over(in_range) - 1).alias("slot"),
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of near equal bytes over all documents."""
    return shard_by_size(table(spark, root, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
