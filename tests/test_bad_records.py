"""Records that abort a load: each mutation of the edge-case dump is caught."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from dumps import EDGE_DUMP, meta_lines
from shelfline.plans.diagnostics import find_bad_records
from shelfline.plans.ingest import ParsedDump
from shelfline.plans.pipeline import LoadRejected, load_catalog
from shelfline.sources import catalog_store as store

REVIEW = "    2001-1-5  customer: C1  rating: 5  votes: 4  helpful: 3"

MUTATIONS = {
    "review_short": (REVIEW, "    2001-1-5  customer: C1  rating:"),
    "review_date": (REVIEW, "    2001-2-30  customer: C1  rating: 5  votes: 4  helpful: 3"),
    "review_number": (REVIEW, "    2001-1-5  customer: C1  rating: five  votes: 4  helpful: 3"),
    "empty_path": ("   |Books[1]|Guides [Pocket][4]", "   |Books[1]|Guides [Pocket][4]\n   |[77]"),
    "no_title": ('  title: Maps: A "Short", Guide\n', ""),
    "no_group": ("  group: Music\n  salesrank: -1", "  salesrank: -1"),
    "self_edge": ("similar: 5  002  003  000  099  002", "similar: 2  002  001"),
    "long_key": ("ASIN: 001", "ASIN: 001456789012345678901"),
}


def test_each_mutation_is_reported_and_clean_file_is_not(spark):
    files = [("clean.txt", EDGE_DUMP)]
    for rule, (old, new) in sorted(MUTATIONS.items()):
        assert old in EDGE_DUMP
        files.append((f"{rule}.txt", EDGE_DUMP.replace(old, new, 1)))
    dump = ParsedDump(meta_lines(spark, *files), bucket_width=16)
    bad = find_bad_records(dump).join(
        dump.kept.select("record_line_id", "file_name"), "record_line_id"
    )
    found: dict[str, set[str]] = {}
    for r in bad.collect():
        found.setdefault(r.file_name.removesuffix(".txt"), set()).add(r.rule)
    assert "clean" not in found
    for rule in MUTATIONS:
        assert found.get(rule) == {rule}, (rule, found.get(rule))


def test_bad_dump_commits_nothing(spark, scratch):
    good = meta_lines(spark, ("d.txt", EDGE_DUMP))
    root = os.path.join(scratch, "catalog")
    counts = {r.table_name: r.n_rows for r in load_catalog(good, root).collect()}
    assert counts == {
        "products": 3,
        "reviews": 6,
        "categories": 6,
        "product_categories": 4,
        "product_similar": 3,
        "records": 4,
    }
    before = store.latest_commit(spark, root)
    bad = meta_lines(spark, ("d.txt", EDGE_DUMP.replace(*MUTATIONS["review_date"], 1)))
    with pytest.raises(LoadRejected):
        load_catalog(bad, root)
    assert store.latest_commit(spark, root) == before
    assert store.read_catalog(spark, root)["reviews"].count() == 6


def test_constraint_violation_discards_staged_tables(spark, scratch):
    from shelfline.plans import normalize as norm
    from shelfline.plans.pipeline import _stage_checked

    dump = ParsedDump(meta_lines(spark, ("d.txt", EDGE_DUMP)))
    tables = norm.build_catalog(dump)
    tables["products"] = tables["products"].unionByName(
        tables["products"].where(F.col("asin") == "001")
    )
    root = os.path.join(scratch, "catalog")
    with pytest.raises(LoadRejected, match="products.pk=1"):
        _stage_checked(spark, tables, root, None)
    assert store.latest_commit(spark, root) is None
    versions = os.path.join(root, store.VERSIONS)
    assert not os.path.exists(versions) or os.listdir(versions) == []
