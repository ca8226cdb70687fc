"""Connected components of a graph given as a table of edges.

Alternates two steps on the edges until nothing changes: every node links its
larger neighbours, then its smaller ones, to the smallest node it knows.  The
edges end up as stars around the smallest node of each component.  Nodes find
their smallest neighbour by an aggregate and a join, never by a list, so a hub
with very many neighbours is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import stored

MAX_ROUNDS = 40


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link the neighbours ``b`` of each node ``a`` to the smallest of them or ``a``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return edges.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _to_smallest(edges.where("a > b"))
    return (
        linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        .where("a > b")
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b), both long.

    ``component`` is the smallest node that can be reached.  Nodes that only
    have edges to themselves do not appear.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, state = stored(ordered.where("a > b").distinct(), "edges"), None
    for _ in range(MAX_ROUNDS):
        now = stars.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        state = now
        stars = stored(_small_star(_large_star(stars)), "edges")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
