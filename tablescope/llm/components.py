"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Every node follows the smallest of its neighbours and itself, and the edges
    between different leaders form the next, smaller graph. Every other round
    orders nodes by a hash, so that long chains shrink by a constant factor too.
    """
    edges = written(edges.filter("a <> b").distinct(), "edges")
    rounds = []
    while not edges.isEmpty():
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))

        def ranked(node: str, turn: int = len(rounds)) -> Column:
            rank = F.xxhash64(F.col(node), F.lit(turn)) if turn % 2 else F.col(node)
            return F.struct(rank.alias("rank"), F.col(node).alias("id"))

        best = ends.groupBy("node").agg(F.min(ranked("other")).alias("best"))
        leaders = written(best.select("node", F.least("best", ranked("node"))["id"].alias("leader")), "leaders")
        rounds.append(leaders)
        for end in ("a", "b"):
            edges = edges.join(leaders.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("leader", end)
        edges = written(edges.filter("a <> b").distinct(), "edges")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("leader"), F.col("leader").alias("last"))
        found = rounds.pop().join(later, "leader", "left").select("node", F.coalesce("last", "leader").alias("leader"))
        found = written(found, "leaders")
    smallest = found.groupBy("leader").agg(F.min("node").alias("component"))
    return found.join(smallest, "leader").select("node", "component")
