"""Every job against its reference SQL on the smallest tables and the odd ones."""

from __future__ import annotations

import pytest

from compare import data_dir, diff, duckdb_rows, spark_rows
from shelfline import jobs
from shelfline.plans import catalog_sql, ingest_sql, products, reports_sql, trends

CASES = {
    "read_records": (jobs.read_records, ingest_sql.READ_RECORDS_SQL),
    "drop_discontinued": (jobs.drop_discontinued, ingest_sql.DROP_DISCONTINUED_SQL),
    "extract_attributes": (jobs.extract_attributes, ingest_sql.EXTRACT_ATTRIBUTES_SQL),
    "extract_attributes_utf8": (jobs.extract_attributes_utf8, ingest_sql.EXTRACT_ATTRIBUTES_UTF8_SQL),
    "extract_similar": (jobs.extract_similar, ingest_sql.EXTRACT_SIMILAR_SQL),
    "extract_category_paths": (jobs.extract_category_paths, ingest_sql.EXTRACT_CATEGORY_PATHS_SQL),
    "extract_reviews": (jobs.extract_reviews, ingest_sql.EXTRACT_REVIEWS_SQL),
    "parse_nested_records": (jobs.parse_nested_records, ingest_sql.PARSE_NESTED_RECORDS_SQL),
    "summarize_products": (jobs.summarize_products, ingest_sql.SUMMARIZE_PRODUCTS_SQL),
    "assign_product_ids": (jobs.assign_product_ids, ingest_sql.ASSIGN_PRODUCT_IDS_SQL),
    "find_bad_records": (jobs.find_bad_records, ingest_sql.FIND_BAD_RECORDS_SQL),
    "dedupe_products": (jobs.dedupe_products, ingest_sql.DEDUPE_PRODUCTS_SQL),
    "flatten_reviews": (jobs.flatten_reviews, ingest_sql.FLATTEN_REVIEWS_SQL),
    "category_edges": (jobs.category_edges, ingest_sql.CATEGORY_EDGES_SQL),
    "category_edges_unchained": (jobs.category_edges_unchained, ingest_sql.CATEGORY_EDGES_UNCHAINED_SQL),
    "dedupe_categories": (jobs.dedupe_categories, ingest_sql.DEDUPE_CATEGORIES_SQL),
    "link_product_categories": (jobs.link_product_categories, ingest_sql.LINK_PRODUCT_CATEGORIES_SQL),
    "link_similar_products": (jobs.link_similar_products, ingest_sql.LINK_SIMILAR_PRODUCTS_SQL),
    "duplicate_asin_records": (jobs.duplicate_asin_records, ingest_sql.DUPLICATE_ASIN_RECORDS_SQL),
    "dangling_similar_edges": (jobs.dangling_similar_edges, ingest_sql.DANGLING_SIMILAR_EDGES_SQL),
    "category_conflicts": (jobs.category_conflicts, ingest_sql.CATEGORY_CONFLICTS_SQL),
    "dump_catalog_changes": (jobs.dump_catalog_changes, ingest_sql.DUMP_CATALOG_CHANGES_SQL),
    "load_catalog": (jobs.load_catalog, ingest_sql.LOAD_CATALOG_SQL),
    "check_integrity": (jobs.check_integrity, catalog_sql.CHECK_INTEGRITY_SQL),
    "repeated_reviews": (jobs.repeated_reviews, catalog_sql.REPEATED_REVIEWS_SQL),
    "catalog_product_measures": (jobs.catalog_product_measures, catalog_sql.CATALOG_PRODUCT_MEASURES_SQL),
    "delete_cascade_products": (jobs.delete_cascade_products, catalog_sql.DELETE_CASCADE_PRODUCTS_SQL),
    "delete_cascade_categories": (jobs.delete_cascade_categories, catalog_sql.DELETE_CASCADE_CATEGORIES_SQL),
    "write_catalog": (jobs.write_catalog, catalog_sql.TABLE_ROW_COUNTS_SQL),
    "export_csv": (jobs.export_csv, catalog_sql.EXPORT_CSV_SQL),
    "run_reports": (jobs.run_reports, reports_sql.RUN_REPORTS_SQL),
    "extreme_reviews": (jobs.extreme_reviews, reports_sql.EXTREME_REVIEWS_SQL),
    "better_selling_similar": (jobs.better_selling_similar, reports_sql.BETTER_SELLING_SIMILAR_SQL),
    "rating_evolution": (jobs.rating_evolution, reports_sql.RATING_EVOLUTION_SQL),
    "rating_evolution_all_reviews": (jobs.rating_evolution_all_reviews, reports_sql.RATING_EVOLUTION_ALL_REVIEWS_SQL),
    "top_sellers_by_group": (jobs.top_sellers_by_group, reports_sql.TOP_SELLERS_BY_GROUP_SQL),
    "most_helpful_products": (jobs.most_helpful_products, reports_sql.MOST_HELPFUL_PRODUCTS_SQL),
    "category_ancestors": (jobs.category_ancestors, reports_sql.CATEGORY_ANCESTORS_SQL),
    "product_category_closure": (jobs.product_category_closure, reports_sql.PRODUCT_CATEGORY_CLOSURE_SQL),
    "positive_helpfulness": (jobs.positive_helpfulness, reports_sql.POSITIVE_HELPFULNESS_SQL),
    "most_helpful_categories": (jobs.most_helpful_categories, reports_sql.MOST_HELPFUL_CATEGORIES_SQL),
    "top_reviewers_by_group": (jobs.top_reviewers_by_group, reports_sql.TOP_REVIEWERS_BY_GROUP_SQL),
    "approx_top_reviewers_by_group": (jobs.approx_top_reviewers_by_group, catalog_sql.TOP_REVIEWERS_BY_GROUP_APPROX_SQL),
    "review_activity_by_month": (jobs.review_activity_by_month, trends.REVIEW_ACTIVITY_BY_MONTH_SQL),
    "category_product_counts": (jobs.category_product_counts, trends.CATEGORY_PRODUCT_COUNTS_SQL),
    "build_product_documents": (jobs.build_product_documents, products.PRODUCT_DOCUMENTS_SQL),
    "recommend_products": (jobs.recommend_products, products.RECOMMEND_PRODUCTS_SQL),
    "compact_stream_changes": (jobs.compact_stream_changes, catalog_sql.COMPACT_STREAM_CHANGES_SQL),
}

# The odd tables (nulls, repeats) are run for the catalog-side jobs, whose
# inputs they change; the dump is the same there.
ODD = [n for n in CASES if n in {
    "check_integrity", "repeated_reviews", "catalog_product_measures", "delete_cascade_products",
    "delete_cascade_categories", "export_csv", "extreme_reviews", "better_selling_similar",
    "rating_evolution", "rating_evolution_all_reviews", "top_sellers_by_group",
    "most_helpful_products", "category_ancestors", "product_category_closure",
    "positive_helpfulness", "most_helpful_categories", "top_reviewers_by_group",
    "approx_top_reviewers_by_group", "dump_catalog_changes", "review_activity_by_month",
    "category_product_counts", "build_product_documents", "recommend_products", "compact_stream_changes",
}]


def _check(spark, name, scale):
    job, sql = CASES[name]
    root = data_dir(scale)
    cols, rows = spark_rows(job(spark, root))
    ecols, erows = duckdb_rows(sql, root)
    assert cols == ecols
    assert diff(rows, erows) is None, diff(rows, erows)


@pytest.mark.parametrize("name", sorted(CASES))
def test_smallest_scale(spark, name):
    _check(spark, name, "sf0.001")


@pytest.mark.parametrize("name", sorted(ODD))
def test_odd_tables(spark, name):
    _check(spark, name, "odd")


def test_read_catalog_counts_every_row(spark, scratch):
    from shelfline.sources import catalog_store as store

    root = data_dir("odd")
    store.write_catalog(jobs.read_tables(spark, root), scratch + "/cat")
    cols, rows = spark_rows(jobs.read_catalog(spark, scratch + "/cat"))
    assert diff(rows, duckdb_rows(catalog_sql.TABLE_ROW_COUNTS_SQL, root)[1]) is None
