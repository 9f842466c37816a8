"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.words import checkpointed


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component): the smallest node reachable from each node of ``links``.

    Every round hangs a node's larger neighbours under its smallest one, then
    its smaller ones, until the links are stars; the number of rounds grows
    with the logarithm of the longest path. No round gathers a node's
    neighbours in one place: the smallest is an aggregate, joined back.
    """
    edges = checkpointed(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                         .where("u <> v").distinct())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        # Links lead from the larger node to the smaller one, here and after every round.
        upward = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
        least = edges.union(upward).groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = upward.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        both_ends = F.explode(F.array("u", "v")).alias("u")
        edges = checkpointed(large.join(down, "u").select(both_ends, F.col("m").alias("v")).where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _digest(edges: DataFrame) -> tuple:
    """Number of links and sum of their hashes, which tell whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
