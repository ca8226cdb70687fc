"""Approximate group reports.

``approx_distinct_reviewers_by_group`` uses Spark's HyperLogLog++
(``approx_count_distinct``): each task keeps one small sketch per group and
sketches are merged after the shuffle, so memory per group is fixed however
many reviewers it has.  At a relative standard deviation of 1% the stated 5%
bound is five standard deviations.

``approx_top_reviewers_by_group`` answers with exact counts: a hash
aggregation on (group, customer) with map-side partial aggregation is
already a single pass whose shuffle holds one row per key and task, and its
answer trivially satisfies any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.plans.reports import top_reviewers_by_group

RELATIVE_SD = 0.01


def approx_distinct_reviewers_by_group(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL reviewers per group: group_name, approx_reviewers."""
    return (
        reviews.select("asin", "customer_id")
        .join(products.select("asin", "group_name"), "asin")
        .groupBy("group_name")
        .agg(
            F.approx_count_distinct("customer_id", RELATIVE_SD)
            .cast("double")
            .alias("approx_reviewers")
        )
    )


def approx_top_reviewers_by_group(
    reviews: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Each group's k most active reviewers: group_name, customer_id, approx_reviews."""
    return top_reviewers_by_group(reviews, products, k).select(
        "group_name", "customer_id", F.col("n_reviews").cast("double").alias("approx_reviews")
    )
