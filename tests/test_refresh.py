"""Refreshing a catalog: replaced, added and deleted products, reruns and stops."""

from __future__ import annotations

import os

import pytest

from dumps import EDGE_DUMP, META_LINES_DDL, dump_rows
from shelfline.plans import pipeline
from shelfline.plans.refresh import refresh_catalog
from shelfline.sources import catalog_store as store

# Made-up records for the test: a listed product with new content (listed again
# below), one that is discontinued, and a new one that leads to both.
NEWER_DUMP = """Id: 1
ASIN: 001
  title: Maps, second edition
  group: Book
  similar: 2  002  010
   |Toys[70]
    2004-5-6  customer: C9  rating: 3  votes: 1  helpful: 1

Id: 2
ASIN: 002
  discontinued product

Id: 10
ASIN: 010
  title: Fresh
  group: Toy
  salesrank: 42
  similar: 3  001  002  003
   |Toys[70]|Blocks[71]

Id: 11
ASIN: 001
  title: Repeated record
  group: Book
    2004-5-7  customer: C1  rating: 5  votes: 0  helpful: 0
"""


def lines(spark, text, first_id=0):
    return spark.createDataFrame(dump_rows(text, f"dump-{first_id}.txt", first_id), META_LINES_DDL)


def rows(spark, root):
    return {n: sorted(map(str, t.collect())) for n, t in store.read_catalog(spark, root).items()}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("refresh") / "catalog")
    pipeline.load_catalog(lines(spark, EDGE_DUMP), root)
    before = store.read_catalog(spark, root)
    ids = {r.asin: r.product_id for r in before["products"].collect()}
    return root, ids, refresh_catalog(lines(spark, NEWER_DUMP, 1000), root).collect()


def test_products_are_replaced_added_and_deleted(spark, refreshed):
    root, ids, found = refreshed
    assert {tuple(r) for r in found} == {
        ("001", "Maps, second edition", "Book", None, 2, 1, 1),
        ("003", "CafÃ©", "Music", None, 1, 0, 1),
        ("010", "Fresh", "Toy", 42, 0, 1, 2),
    }
    cat = store.read_catalog(spark, root)
    now = {r.asin: r.product_id for r in cat["products"].collect()}
    assert (now["001"], now["003"]) == (ids["001"], ids["003"]) and now["010"] > max(ids.values())
    edges = {tuple(r) for r in cat["product_similar"].collect()}
    assert edges == {("001", "010"), ("003", "001"), ("010", "001"), ("010", "003")}
    assert {70, 71, 1} <= {r.category_id for r in cat["categories"].collect()}
    assert not pipeline.check_integrity(cat).where("n_violations > 0").collect()


def test_again_changes_nothing(spark, refreshed):
    root, _, _ = refreshed
    before, commit = rows(spark, root), store.latest_commit(spark, root)
    refresh_catalog(lines(spark, NEWER_DUMP, 1000), root)
    assert store.latest_commit(spark, root) == commit
    # Also where the dump is refreshed anew, as after another change.
    pipeline.compact_catalog(spark, root)
    assert rows(spark, root) == before
    store.commit_catalog(
        spark, root, "none", tables=store.table_parts(store.latest_commit(spark, root))
    )
    refresh_catalog(lines(spark, NEWER_DUMP, 1000), root)
    assert rows(spark, root) == before


def test_bad_dumps_and_overlaps_change_nothing(spark, refreshed, monkeypatch):
    root, _, _ = refreshed
    before = rows(spark, root)
    with pytest.raises(pipeline.LoadRejected):
        refresh_catalog(lines(spark, "Id: 5\nASIN: 005\n  group: Book\n", 5000), root)
    base = store.latest_commit(spark, root)
    store.commit_catalog(spark, root, base["version"], tables=store.table_parts(base))
    stored = os.listdir(f"{root}/versions")
    monkeypatch.setattr(store, "latest_commit", lambda *_: base)
    with pytest.raises(store.OverlappingCommitError):
        refresh_catalog(lines(spark, "Id: 5\nASIN: 001\n  discontinued product\n", 5000), root)
    monkeypatch.undo()
    assert rows(spark, root) == before and os.listdir(f"{root}/versions") == stored
