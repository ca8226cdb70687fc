"""Ancestor closure of a parent-pointer forest by pointer doubling.

``pairs_k`` holds every (node, ancestor, depth) with depth <= 2^k.  The pairs
of depth 2^k+1 .. 2^(k+1) are exactly the pairs of depth 2^k joined with
``pairs_k`` (a path of length d > 2^k splits uniquely into a first leg of
length 2^k and a rest), so each round adds only new pairs, with no duplicate
routes to remove, and a forest of depth D needs about log2(D) rounds.  Each
round's result is checkpointed to the session's shared checkpoint folder, so
the plan does not grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import checkpoint_root

# Rounds allowed; 2^MAX_ROUNDS levels exceeds any real hierarchy.
MAX_ROUNDS = 30


def _cut_lineage(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ancestor_pairs(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """All (node, ancestor, depth) pairs with depth >= 1.

    A walk stops at a NULL parent or at a parent that is not itself a node.
    Columns: node, ancestor, depth (int).  Raises if the graph has a cycle: a
    node that becomes its own ancestor.  One small aggregate per round decides
    whether to go on.
    """
    ids = nodes.select(F.col(node_col).alias("ancestor")).distinct()
    step = (
        nodes.where(F.col(parent_col).isNotNull())
        .select(
            F.col(node_col).alias("node"),
            F.col(parent_col).alias("ancestor"),
            F.lit(1).alias("depth"),
        )
        .join(ids, "ancestor", "left_semi")
        .select("node", "ancestor", "depth")
    )
    pairs = _cut_lineage(step)
    length = 1
    for _ in range(MAX_ROUNDS):
        state = pairs.agg(
            F.count_if(F.col("depth") == length).alias("longest"),
            F.count_if(F.col("node") == F.col("ancestor")).alias("loops"),
        ).first()
        if state.loops:
            break
        if state.longest == 0:
            return pairs
        longest = pairs.where(F.col("depth") == length)
        rest = pairs.select(
            F.col("node").alias("_mid"),
            F.col("ancestor").alias("_anc"),
            F.col("depth").alias("_d"),
        )
        extended = longest.join(rest, F.col("ancestor") == F.col("_mid")).select(
            "node",
            F.col("_anc").alias("ancestor"),
            (F.col("depth") + F.col("_d")).alias("depth"),
        )
        pairs = _cut_lineage(pairs.unionByName(extended))
        length *= 2
    raise ValueError("parent pointers form a cycle or exceed the depth limit")


def ancestors_with_self(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Every node paired with itself (depth 0) and each of its ancestors."""
    selves = nodes.select(
        F.col(node_col).alias("node"),
        F.col(node_col).alias("ancestor"),
        F.lit(0).alias("depth"),
    )
    return selves.unionByName(ancestor_pairs(nodes, node_col, parent_col))
