"""Merging a new dump into a catalog: ids continue, old rows stay, reruns add nothing."""

from __future__ import annotations

import os

import pytest

from dumps import EDGE_DUMP, META_LINES_DDL, dump_rows
from shelfline.plans.pipeline import load_catalog, merge_dump
from shelfline.sources import catalog_store as store

# Made-up records for the test: a known ASIN with new content, a new ASIN
# (twice), a new category and an edge to a product of the first load.
NEW_DUMP = """Id: 9
ASIN: 001
  title: Renamed
  group: Book
    2004-5-6  customer: C9  rating: 3  votes: 1  helpful: 1

Id: 10
ASIN: 010
  title: Fresh
  group: Toy
  salesrank: 42
  similar: 2  001  777
   |Toys[70]
    2004-5-7  customer: C1  rating: 5  votes: 0  helpful: 0

Id: 11
ASIN: 010
  title: Fresh again
  group: Toy
"""


def test_merge(spark, scratch):
    root = os.path.join(scratch, "catalog")
    load_catalog(spark.createDataFrame(dump_rows(EDGE_DUMP, "a.txt"), META_LINES_DDL), root).collect()
    before = store.read_catalog(spark, root)
    old_products = {r.asin: tuple(r) for r in before["products"].select("product_id", "asin", "title", "group_name", "salesrank").collect()}
    n_old_reviews = before["reviews"].count()

    new = spark.createDataFrame(dump_rows(NEW_DUMP, "b.txt", 1000), META_LINES_DDL)
    merged = {r.asin: tuple(r) for r in merge_dump(new, root).collect()}
    # Existing rows never change; the new ASIN takes the first of its records,
    # numbered after the catalog's largest id (3) in dump order: 4, 5, 6.
    for asin, row in old_products.items():
        assert merged[asin] == row
    assert merged["010"] == (5, "010", "Fresh", "Toy", 42)
    cat = store.read_catalog(spark, root)
    reviews = {r.review_id: r.asin for r in cat["reviews"].collect()}
    assert len(reviews) == n_old_reviews + 2
    assert reviews[n_old_reviews + 1] == "001" and reviews[n_old_reviews + 2] == "010"
    assert (70, "Toys", None) in {tuple(r) for r in cat["categories"].collect()}
    assert ("010", "001") in {tuple(r) for r in cat["product_similar"].collect()}
    assert ("010", "777") not in {tuple(r) for r in cat["product_similar"].collect()}

    # Only new rows were written: the old folder stays, the new one has two reviews.
    old, added = store.table_parts(store.latest_commit(spark, root))["reviews"].folders
    assert spark.read.parquet(f"{root}/{old}").count() == n_old_reviews
    assert spark.read.parquet(f"{root}/{added}").count() == 2

    # Running the same merge again commits nothing new and adds no review.
    commit = store.latest_commit(spark, root)
    merge_dump(new, root).collect()
    assert store.latest_commit(spark, root) == commit
    assert store.read_catalog(spark, root)["reviews"].count() == n_old_reviews + 2


def test_overlapping_merges_lose_nothing(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "catalog")
    load_catalog(spark.createDataFrame(dump_rows(EDGE_DUMP, "a.txt"), META_LINES_DDL), root)
    base, latest = store.latest_commit(spark, root), store.latest_commit
    first = spark.createDataFrame(dump_rows(NEW_DUMP, "b.txt", 1000), META_LINES_DDL)
    second = spark.createDataFrame(dump_rows(NEW_DUMP.replace("010", "020"), "c.txt", 2000), META_LINES_DDL)
    merge_dump(first, root)
    # The second merge read the catalog before the first committed.
    monkeypatch.setattr(store, "latest_commit", lambda *_: base)
    with pytest.raises(store.OverlappingCommitError):
        merge_dump(second, root)
    monkeypatch.setattr(store, "latest_commit", latest)
    assert {"010", "020"} <= {r.asin for r in merge_dump(second, root).collect()}
