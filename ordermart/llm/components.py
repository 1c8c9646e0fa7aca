"""Connected components of a link table by alternating stars, in a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import written


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours to its smallest one: larger neighbours only, or smaller ones and itself."""
    near = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if both_ways:
        near = near.union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = near.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
    tied = near.join(least, "node")
    if both_ways:
        tied = tied.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("other").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return tied.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two longs a, b): root is the smallest node it can reach.

    Each round writes its links, at most one per node and neighbour, and the number of rounds grows
    with the logarithm of the longest path. Null ends and links to oneself are left out.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = written(down.where("a != b").distinct(), "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.max("a")).first()
        if now == before:
            break
        before = now
        links = written(_stars(_stars(links, both_ways=True), both_ways=False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
