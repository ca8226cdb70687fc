"""Ancestor closure by pointer doubling against a brute-force walk."""

from __future__ import annotations

import random

import pytest

from shelfline.operators.closure import ancestor_pairs
from shelfline.plans.reports import category_ancestors


def brute_force(parents: dict[int, int | None]) -> set[tuple[int, int, int]]:
    out = set()
    for node in parents:
        out.add((node, node, 0))
        cur, depth = parents[node], 0
        while cur is not None and cur in parents:
            depth += 1
            out.add((node, cur, depth))
            cur = parents[cur]
    return out


def test_random_forest_with_deep_chain_and_dangling_parents(spark):
    rng = random.Random(3)
    parents: dict[int, int | None] = {0: None}
    for i in range(1, 70):  # a 69-level chain
        parents[i] = i - 1
    for i in range(100, 400):
        parents[i] = rng.choice([None, rng.randrange(0, i)])
    parents[500] = 9999  # names a missing id: the walk stops there
    df = spark.createDataFrame(list(parents.items()), "category_id int, parent_id int")
    got = {tuple(r) for r in category_ancestors(df).collect()}
    assert got == brute_force(parents)


def test_cycle_is_refused(spark):
    df = spark.createDataFrame([(1, 2), (2, 1)], "category_id int, parent_id int")
    with pytest.raises(ValueError):
        ancestor_pairs(df, "category_id", "parent_id").collect()
