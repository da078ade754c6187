"""Connected components of a graph by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.stored import stored

#: Parts over which the neighbours of a node are spread.
HUB_PARTS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``.

    The component is the smallest node reachable.  Edges have no direction;
    repeated edges and self-loops are allowed, nulls are ignored.  Each pass
    links every node's neighbours to the smallest of them, so the graph becomes
    a set of stars in a number of passes that grows with the logarithm of its
    size.  Only minima are aggregated per node, never neighbour lists, and the
    edges of a pass are written out before the next begins.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.where("a > b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = stored(_small_star(_large_star(edges)), "edges")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbourhood.

    The neighbours of one node, maybe a large part of all, are spread over
    several parts, each with its own copy of that smallest node.
    """
    lowest = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
    lowest = lowest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HUB_PARTS - 1))))
    spread = edges.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(HUB_PARTS)).cast("int"))
    return spread.join(lowest, ["b", "part"], "left").select("a", F.coalesce("low", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()
