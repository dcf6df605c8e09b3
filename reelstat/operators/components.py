"""Connected components of large graphs by alternating star contractions.

Each round first links the larger neighbours of every node to its smallest
neighbour, then the smaller ones likewise. Paths halve with every round, so a
chain of a thousand nodes settles in about ten, and the edges never grow in
number. Both steps are a partial-then-final minimum and a join, so the edges of
a hot node are split over many tasks. Edges are checkpointed to the shared
checkpoint folder every round: the plan stays short and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import checkpoint_dir


def _state(edges: DataFrame) -> tuple:
    """Count and hash total of the edges; equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that ``edges`` names, component being the smallest node joined to it.

    ``edges`` holds pairs of ids in the columns ``a`` and ``b``; loops and repeated
    pairs are fine. Rounds go on until the edges no longer change.
    """
    checkpoint_dir(edges.sparkSession)
    named = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    pairs, before = named.where("node > root"), None
    while (state := _state(pairs)) != before:
        before = state
        both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.where("root > node").join(least, "node")
                  .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = (larger.join(least, "node").where("root > least")
                   .select(F.col("root").alias("node"), F.col("least").alias("root")))
        pairs = smaller.unionByName(least.withColumnRenamed("least", "root")).distinct().checkpoint()
    nodes = named.select("node").union(named.select("root")).distinct()
    return nodes.join(pairs, "node", "left").select("node", F.coalesce("root", "node").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``left, component`` where component is the smallest ``left`` id joined to it.

    ``edges`` holds (left, right) pairs. Everything joined to one ``right`` id is
    joined to the smallest ``left`` id there, which leaves a graph of ``left`` ids.
    """
    edges = edges.select(left, right).distinct()
    smallest = edges.groupBy(right).agg(F.min(left).alias("smallest"))
    return connected_components(edges.join(smallest, right), left, "smallest").withColumnRenamed("node", left)
