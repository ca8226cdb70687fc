"""Jobs over a stored catalog: repeated reviews, product measures, merge preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.plans.ingest import ParsedDump
from shelfline.plans.normalize import dedupe_products

REVIEW_CONTENT = ["asin", "customer_id", "review_date", "rating", "votes", "helpful"]


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of reviews equal in every column but review_id (NULL equals NULL).

    Columns: the six content columns, n_rows, first_review_id.
    """
    return (
        reviews.groupBy(*REVIEW_CONTENT)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("review_id").alias("first_review_id"),
        )
        .where(F.col("n_rows") > 1)
    )


def catalog_product_measures(
    products: DataFrame, links: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Links, reviews, low ratings and mean rating of every product.

    Both detail tables are aggregated per ASIN before the joins, so the
    joins see one row per product.
    """
    link_counts = links.groupBy("asin").agg(F.count(F.lit(1)).alias("_links"))
    review_stats = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.count_if(F.col("rating") <= 2).alias("_low"),
        F.avg("rating").alias("avg_rating"),
    )
    return (
        products.select("asin")
        .join(link_counts, "asin", "left")
        .join(review_stats, "asin", "left")
        .select(
            "asin",
            F.coalesce("_links", F.lit(0)).cast("int").alias("n_categories"),
            F.coalesce("_reviews", F.lit(0)).cast("int").alias("n_reviews"),
            F.coalesce("_low", F.lit(0)).cast("int").alias("n_low_ratings"),
            "avg_rating",
        )
    )


def dump_catalog_changes(dump: ParsedDump, products: DataFrame) -> DataFrame:
    """Classify each ASIN of the dump as 'new', 'changed' or 'same' against the catalog."""
    incoming = dedupe_products(dump).select("asin", "title", "group_name", "salesrank")
    current = products.select(
        "asin",
        F.col("title").alias("_title"),
        F.col("group_name").alias("_group"),
        F.col("salesrank").alias("_rank"),
        F.lit(True).alias("_known"),
    )
    same = (
        F.col("title").eqNullSafe(F.col("_title"))
        & F.col("group_name").eqNullSafe(F.col("_group"))
        & F.col("salesrank").eqNullSafe(F.col("_rank"))
    )
    return incoming.join(current, "asin", "left").select(
        "asin",
        F.when(F.col("_known").isNull(), "new")
        .when(same, "same")
        .otherwise("changed")
        .alias("status"),
    )
