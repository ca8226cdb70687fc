"""The five-record edge-case dump: every table and report, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dumps import EDGE_DUMP, meta_lines
from shelfline.plans import normalize as norm
from shelfline.plans import reports
from shelfline.plans.ingest import ParsedDump


@pytest.fixture(scope="module", params=["lf", "crlf", "no_preamble"])
def catalog(request, spark):
    text = EDGE_DUMP
    if request.param == "no_preamble":
        text = EDGE_DUMP.split("\n", 2)[2]
        assert text.startswith("Id:")
    ml = meta_lines(spark, ("dump-0.txt", text), crlf=request.param == "crlf")
    dump = ParsedDump(ml, bucket_width=8)
    return dump, norm.build_catalog(dump)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_products(catalog):
    _, cat = catalog
    got = rows(
        cat["products"],
        "asin", "salesrank", "n_categories", "n_reviews", "n_low_ratings", "avg_rating",
    )
    assert got == [
        ("001", 500, 2, 4, 1, 4.0),
        ("002", 0, 2, 1, 0, 4.0),
        ("003", None, 0, 0, 0, None),
    ]
    titles = dict(rows(cat["products"], "asin", "title"))
    assert titles["001"] == 'Maps: A "Short", Guide'
    assert titles["003"] == "CafÃ©"


def test_product_ids_count_discarded_duplicates(catalog):
    _, cat = catalog
    assert rows(cat["products"], "asin", "product_id") == [("001", 1), ("002", 2), ("003", 3)]


def test_categories_chained_and_unchained(catalog):
    dump, cat = catalog
    assert rows(cat["categories"], "category_id", "name", "parent_id") == [
        (1, "Books", None),
        (2, "Travel", 1),
        (3, "General", 2),
        (4, "Guides [Pocket]", 1),
        (5, "Media", 2),
        (6, "General", 5),
    ]
    unchained = norm.dedupe_categories(norm.category_edges(dump, chain_paths=False))
    assert dict(rows(unchained, "category_id", "parent_id"))[5] is None


def test_links_and_edges(catalog):
    _, cat = catalog
    assert rows(cat["product_categories"], "asin", "category_id") == [
        ("001", 3), ("001", 4), ("002", 2), ("002", 6),
    ]
    assert rows(cat["product_similar"], "asin", "similar_asin") == [
        ("001", "002"), ("001", "003"), ("003", "001"),
    ]


def test_reviews_numbered_in_dump_order(catalog):
    _, cat = catalog
    assert rows(cat["reviews"], "review_id", "asin") == [
        (1, "001"), (2, "001"), (3, "001"), (4, "001"), (5, "002"), (6, "003"),
    ]


def test_extreme_reviews(catalog):
    _, cat = catalog
    out = reports.extreme_reviews(cat["reviews"], asin="001")
    top = [r.review_id for r in out.where("side = 'top'").orderBy("pos").collect()]
    bottom = [r.review_id for r in out.where("side = 'bottom'").orderBy("pos").collect()]
    assert top == [1, 2, 3, 4]
    assert bottom == [4, 3, 1, 2]


def test_better_selling_similar(catalog):
    _, cat = catalog
    out = reports.better_selling_similar(cat["products"], cat["product_similar"], asin="001")
    assert rows(out, "similar_asin") == [("002",)]


def test_rating_evolution_both_variants(catalog):
    _, cat = catalog
    pairs = reports.rating_evolution(cat["reviews"], asin="001").orderBy("review_date", "rating")
    assert [r.running_avg for r in pairs.collect()] == [
        Decimal("5.00"), Decimal("4.50"), Decimal("3.66"),
    ]
    every = reports.rating_evolution_all_reviews(cat["reviews"], asin="001").orderBy(
        "review_date", "review_id"
    )
    assert [r.running_avg for r in every.collect()] == [
        Decimal("5.00"), Decimal("5.00"), Decimal("4.66"), Decimal("4.00"),
    ]


def test_group_reports(catalog):
    _, cat = catalog
    assert rows(reports.top_sellers_by_group(cat["products"]), "group_name", "asin") == [
        ("Book", "001"),
    ]
    assert rows(
        reports.top_reviewers_by_group(cat["reviews"], cat["products"]),
        "group_name", "customer_id", "n_reviews",
    ) == [("Book", "C1", 3), ("Book", "C2", 1), ("Book", "C3", 1), ("Music", "C2", 1)]


def test_helpfulness_reports(catalog):
    _, cat = catalog
    got = dict(rows(reports.most_helpful_products(cat["reviews"], cat["products"]), "asin", "avg_helpfulness"))
    assert got["001"] == pytest.approx(2 / 3)
    assert got["002"] == pytest.approx(0.6)
    assert got["003"] == pytest.approx(0.0)
    pos = dict(rows(reports.positive_helpfulness(cat["reviews"]), "asin", "avg_helpful"))
    assert pos == {"001": pytest.approx(5 / 3), "002": pytest.approx(6.0)}
    closure = reports.product_category_closure(cat["product_categories"], cat["categories"])
    assert closure.agg(F.sum("routes")).first()[0] == 11
    assert dict(rows(closure.where("category_id = 1"), "asin", "routes")) == {"001": 2, "002": 2}
    top = reports.most_helpful_categories(
        cat["reviews"], cat["product_categories"], cat["categories"]
    )
    assert rows(top, "category_id", "avg_helpful") == [
        (1, Decimal("3.83")),
        (2, Decimal("4.55")),
        (3, Decimal("1.66")),
        (5, Decimal("6.00")),
        (6, Decimal("6.00")),
    ]


def test_malformed_utf8_costs_one_character(spark):
    rows = [(1, "d.txt", 1, bytearray(b"Id:   1")), (2, "d.txt", 2, bytearray(b"  title: caf\xc3\xa9 \xff!"))]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line binary")
    assert [r.title for r in ParsedDump(lines, "UTF-8").kept.collect()] == ["café �!"]
