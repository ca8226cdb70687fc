"""Integrity rules over stored tables: every rule counts, and no table is read once per rule."""

from __future__ import annotations

import datetime

from shelfline.plans.integrity import check_integrity
from shelfline.schema import CATALOG_SCHEMAS

DAY = datetime.date(2001, 2, 3)
LONG = "L" * 40  # too long for an ASIN

# Made-up rows: each of the 23 rules is broken exactly once.
ROWS = {
    "products": [
        (1, "A", "a", "Book", 1),
        (2, "A", None, "Book", 1),
        (3, "B", "b", None, 1),
        (4, LONG, "c", "Book", 1),
        (5, "C", "d", "G" * 200, 1),
    ],
    "categories": [(1, "top", None), (1, "top", None), (2, None, 1), (3, "lost", 99)],
    "product_categories": [("A", 1), ("A", 1), (LONG, 1), ("Z", 1), ("A", 77)],
    "product_similar": [("A", "B"), ("A", "B"), (LONG, "A"), ("A", LONG), ("B", "B"), ("Z", "A"), ("A", "Z")],
    "reviews": [
        (1, "A", "c", DAY, 5, 1, 1),
        (1, "A", "c", DAY, 5, 1, 1),
        (2, "A", "c", None, 5, 1, 1),
        (3, LONG, "c", DAY, 5, 1, 1),
        (4, "A", "c" * 40, DAY, 5, 1, 1),
        (5, "Z", "c", DAY, 5, 1, 1),
    ],
}
COLUMNS = {
    "products": ["product_id", "asin", "title", "group_name", "salesrank"],
    "categories": ["category_id", "name", "parent_id"],
    "product_categories": ["asin", "category_id"],
    "product_similar": ["asin", "similar_asin"],
    "reviews": ["review_id", "asin", "customer_id", "review_date", "rating", "votes", "helpful"],
}


def _stored(spark, scratch):
    tables = {}
    for name, rows in ROWS.items():
        types = {f.name: f.dataType.simpleString() for f in CATALOG_SCHEMAS[name].fields}
        schema = ", ".join(f"{c} {types[c]}" for c in COLUMNS[name])
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}")
        tables[name] = spark.read.parquet(f"{scratch}/{name}")
    return tables


def test_every_rule_counts_its_violation(spark, scratch):
    found = check_integrity(_stored(spark, scratch)).collect()
    assert len(found) == 23
    assert {(r.table_name, r.rule): r.n_violations for r in found if r.n_violations != 1} == {}


def test_rules_of_a_table_share_one_scan(spark, scratch):
    plan = check_integrity(_stored(spark, scratch))._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    # Once for all rules on the rows, once for the reference to products.
    assert sum("customer_id" in line for line in scans) == 2
