"""Integrity checks: clean after a load and after cascading deletes; violations counted."""

from __future__ import annotations

from pyspark.sql import functions as F

from dumps import EDGE_DUMP, meta_lines
from shelfline.plans import integrity
from shelfline.plans import normalize as norm
from shelfline.plans.ingest import ParsedDump


def _catalog(spark):
    """The edge-case catalog, materialised as small in-memory tables."""
    built = norm.build_catalog(ParsedDump(meta_lines(spark, ("d.txt", EDGE_DUMP))))
    return {k: spark.createDataFrame(v.collect(), v.schema) for k, v in built.items()}


def _violations(cat):
    return {(r.table_name, r.rule): r.n_violations for r in integrity.check_integrity(cat).collect()}


def test_clean_after_load_and_deletes(spark):
    cat = _catalog(spark)
    before = _violations(cat)
    assert len(before) == 23 and set(before.values()) == {0}
    doomed = cat["products"].where(F.col("group_name") == "Music")
    after_products = integrity.delete_products_cascade(cat, doomed)
    assert set(_violations(after_products).values()) == {0}
    assert after_products["product_similar"].count() == 1
    roots = cat["categories"].where(F.col("category_id") == 2)
    after_categories = integrity.delete_categories_cascade(cat, roots)
    assert set(_violations(after_categories).values()) == {0}
    assert sorted(r.category_id for r in after_categories["categories"].collect()) == [1, 4]


def test_each_kind_of_violation_is_counted(spark):
    cat = _catalog(spark)
    # Rows made up for the test, each breaking one rule.
    bad = dict(cat)
    bad["products"] = cat["products"].unionByName(
        cat["products"].where(F.col("asin") == "001").withColumn("title", F.lit(None).cast("string"))
    )
    bad["product_similar"] = cat["product_similar"].unionByName(
        spark.createDataFrame([("002", "002"), ("002", "999")], "asin string, similar_asin string")
    )
    bad["reviews"] = cat["reviews"].unionByName(
        cat["reviews"].where(F.col("review_id") == 1).withColumn("customer_id", F.lit("C" * 21))
    )
    got = {k: v for k, v in _violations(bad).items() if v}
    assert got == {
        ("products", "pk"): 1,
        ("products", "nn_title"): 1,
        ("product_similar", "no_self_edge"): 1,
        ("product_similar", "fk_similar_asin"): 1,
        ("reviews", "pk"): 1,
        ("reviews", "len_customer_id"): 1,
    }


def test_combined_delete(spark):
    cat = _catalog(spark)
    after = integrity.delete_cascade(
        cat,
        asins=spark.createDataFrame([("003",)], "asin string"),
        category_ids=spark.createDataFrame([(5,)], "category_id int"),
    )
    assert sorted(r.asin for r in after["products"].collect()) == ["001", "002"]
    assert sorted(r.category_id for r in after["categories"].collect()) == [1, 2, 3, 4]
    assert set(_violations(after).values()) == {0}
