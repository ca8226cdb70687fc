"""Every job runs inside the JVM: no Python evaluation in any physical plan."""

from __future__ import annotations

import pytest

from compare import data_dir
from shelfline import jobs
from shelfline.plans.ingest import record_summary

JOBS = [
    "read_records", "extract_attributes", "extract_category_paths", "extract_reviews",
    "parse_nested_records", "dedupe_products", "flatten_reviews", "dedupe_categories",
    "link_similar_products", "find_bad_records", "check_integrity", "extreme_reviews",
    "better_selling_similar", "rating_evolution", "rating_evolution_all_reviews",
    "top_sellers_by_group", "most_helpful_products", "product_category_closure",
    "most_helpful_categories", "top_reviewers_by_group", "approx_distinct_reviewers_by_group",
    "review_activity_by_month", "category_product_counts", "repeated_reviews",
    "catalog_product_measures", "dump_catalog_changes",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_lines_are_summed_up_without_their_text(spark):
    summary = record_summary(jobs.parse_dump(spark, data_dir("sf0.001")).lines)
    grouped = summary._jdf.queryExecution().optimizedPlan().children().head().output().toString()
    assert "text" not in grouped and "toks" not in grouped
