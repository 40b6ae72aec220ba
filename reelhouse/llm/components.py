"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges(a, b)`` with the ``root`` of its component, one node of it.

    Every round points each node at its neighbour of least hash, if that is less
    than its own, and draws the edges anew between the nodes pointed at. The hash
    order keeps long chains from shrinking by one node a round. Nodes of
    self-loops only are their own root; an empty table gives an empty one.
    """
    both = edges.select("a", "b").union(edges.select("b", "a"))
    edges = store(both.distinct(), "edges")
    rounds = []
    while True:
        ranked = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("to")))
        least = F.least(F.col("least"), F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("to")))
        step = edges.groupBy("a").agg(ranked.alias("least")).select(F.col("a").alias("node"), least["to"].alias("root"))
        rounds.append(step := store(step, "pointers"))
        edges = (
            edges.where("a != b")
            .join(step.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
            .join(step.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
            .where("x != y")
            .select(F.col("x").alias("a"), F.col("y").alias("b"))
            .distinct()
        )
        edges = store(edges, "edges")
        if edges.isEmpty():
            break
    found = rounds.pop()
    while rounds:
        after = found.select(F.col("node").alias("root"), F.col("root").alias("top"))
        found = rounds.pop().join(after, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
    return found
