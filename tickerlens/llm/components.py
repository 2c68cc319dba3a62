"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); the root is the component's least node.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its least neighbour, then its smaller ones.  Only links move
    between tasks, never through Spark's driver; each round is written, so a
    lost executor repeats one round.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(roots.hint("merge"), "a").select(F.explode(F.array("a", "b")).alias("a"), "root").where("a <> root")
        links = materialize(small.select("a", F.col("root").alias("b")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(links.select("b", "b").distinct())
