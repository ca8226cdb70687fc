"""Catalog-wide trend and sizing reports.

``review_activity_by_month`` follows review volume, reviewer reach and mean
rating of each product group month by month.  ``category_product_counts``
sizes every category by the distinct products filed under it or any of its
descendants.  Both aggregate before they join, so the joins see one row per
product or per (product, category) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.operators.sizing import broadcast_if_small
from shelfline.plans.reports import category_ancestors


def review_activity_by_month(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per product group and calendar month: reviews, distinct reviewers, mean rating.

    Columns: group_name, month (first day of the month), n_reviews,
    n_reviewers (distinct non-NULL customer ids), avg_rating (non-NULL
    ratings).  Reviews without a product or a date are left out.
    """
    return (
        reviews.where(F.col("review_date").isNotNull())
        .select("asin", "customer_id", "rating", F.trunc("review_date", "month").alias("month"))
        .join(products.select("asin", "group_name"), "asin")
        .groupBy("group_name", "month")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("customer_id").alias("n_reviewers"),
            F.avg("rating").alias("avg_rating"),
        )
    )


def category_product_counts(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: distinct products linked to it or to any descendant.

    Columns: category_id, name, n_products.  Categories with no product under
    them are listed with 0.  Links are made distinct per (product, linked
    category) before the expansion to ancestors.
    """
    pairs = links.select("asin", "category_id").where(F.col("asin").isNotNull()).distinct()
    anc = broadcast_if_small(
        category_ancestors(categories).select(
            F.col("category_id").alias("_linked"), F.col("ancestor_id").alias("category_id")
        )
    )
    counts = (
        pairs.join(anc, pairs["category_id"] == anc["_linked"])
        .select("asin", anc["category_id"])
        .groupBy("category_id")
        .agg(F.count_distinct("asin").alias("n_products"))
    )
    return (
        categories.select("category_id", "name")
        .join(counts, "category_id", "left")
        .select("category_id", "name", F.coalesce("n_products", F.lit(0)).alias("n_products"))
    )


REVIEW_ACTIVITY_BY_MONTH_SQL = """
SELECT p.group_name, date_trunc('month', r.review_date)::DATE AS month, count(*) AS n_reviews,
  count(DISTINCT r.customer_id) AS n_reviewers, avg(r.rating)::DOUBLE AS avg_rating
FROM reviews r JOIN products p USING (asin)
WHERE r.review_date IS NOT NULL
GROUP BY p.group_name, date_trunc('month', r.review_date)
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
WITH RECURSIVE walk(asin, category_id) AS (
  SELECT DISTINCT asin, category_id FROM product_categories WHERE asin IS NOT NULL
  UNION
  SELECT w.asin, c.parent_id
  FROM walk w JOIN categories c ON c.category_id = w.category_id
  WHERE c.parent_id IS NOT NULL
    AND c.parent_id IN (SELECT category_id FROM categories)
)
SELECT c.category_id, c.name,
  coalesce((SELECT count(DISTINCT w.asin) FROM walk w WHERE w.category_id = c.category_id), 0)
    AS n_products
FROM categories c
"""
