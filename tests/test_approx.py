"""Approximate distinct reviewers stay within 5% of the exact count."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import data_dir
from shelfline import jobs


def test_distinct_reviewers_within_bound(spark):
    root = data_dir("sf0.01")
    est = {r.group_name: r.approx_reviewers for r in jobs.approx_distinct_reviewers_by_group(spark, root).collect()}
    exact = {
        r.group_name: r.n
        for r in jobs.read_table(spark, root, "reviews")
        .join(jobs.read_table(spark, root, "products"), "asin")
        .groupBy("group_name")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for group, n in exact.items():
        assert abs(est[group] - n) <= 0.05 * n, (group, est[group], n)
