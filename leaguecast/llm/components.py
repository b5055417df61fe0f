"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.operators.ordered import checkpointed


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among the neighbours and itself."""
    smallest = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    linked = edges.join(smallest, "a")
    if only_larger:
        return linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    both = F.explode(F.array("a", "b"))
    return linked.select(both.alias("a"), F.col("low").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node of ``edges`` (columns ``a, b``); the smallest node names it.

    Neighbours are linked to the smallest node in sight, first the larger ones
    and then the smaller ones, until every node points at its component's
    smallest node. The number of passes grows with the logarithm of the longest
    chain. Links of a node to itself and repeated links are harmless.
    """
    proper = F.col("a") != F.col("b")
    edges = checkpointed(edges.where(proper).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        summary = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("all")).first()
        if summary == before or summary["n"] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b"), F.col("b"))).distinct()
        before = summary
        both_ways = edges.union(edges.select("b", "a"))
        large = _to_smallest(both_ways, only_larger=True).where(proper).distinct()
        edges = checkpointed(_to_smallest(large, only_larger=False).where(proper).distinct())
