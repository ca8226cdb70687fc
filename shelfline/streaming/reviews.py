"""Streaming review jobs: product measures, top reviewers, rating curves.

The review stream is any streaming DataFrame with the reviews schema (for
instance ``spark.readStream.schema(...).parquet(folder)`` over files that
arrive in review_id order).  Each job keeps a small maintained result whose
final value equals the batch report over all reviews; late reviews with old
dates count like any other, because nothing is windowed by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans import reports
from shelfline.schema import CATALOG_SCHEMAS
from shelfline.streaming import maintained


def review_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Reviews read as a stream of Parquet files from ``folder``."""
    return (
        spark.readStream.schema(CATALOG_SCHEMAS["reviews"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def product_measures_updates(reviews: DataFrame) -> DataFrame:
    """Streaming aggregate of review count, low ratings and rating sums per product."""
    return (
        reviews.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if(F.col("rating") <= 2).alias("n_low_ratings"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rating_count"),
        )
    )


def maintain_product_measures(reviews: DataFrame, state_root: str) -> None:
    """Run the product-measure stream until its source is exhausted."""
    maintained.run_to_end(
        product_measures_updates(reviews),
        f"{state_root}/product_measures",
        f"{state_root}/checkpoints/product_measures",
    )


def product_measures(spark: SparkSession, state_root: str) -> DataFrame:
    """Current measures: asin, n_reviews, n_low_ratings, avg_rating."""
    cur = maintained.current(spark, f"{state_root}/product_measures", ["asin"])
    return cur.select(
        "asin",
        F.col("n_reviews").cast("long"),
        F.col("n_low_ratings").cast("long"),
        F.try_divide(F.col("rating_sum").cast("double"), F.col("rating_count").cast("double")).alias(
            "avg_rating"
        ),
    )


def reviewer_count_updates(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Streaming review counts per (group, customer), joined with static products."""
    return (
        reviews.select("asin", "customer_id")
        .join(products.select("asin", "group_name"), "asin")
        .groupBy("group_name", "customer_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )


def maintain_reviewer_counts(reviews: DataFrame, products: DataFrame, state_root: str) -> None:
    maintained.run_to_end(
        reviewer_count_updates(reviews, products),
        f"{state_root}/reviewer_counts",
        f"{state_root}/checkpoints/reviewer_counts",
    )


def top_reviewers(spark: SparkSession, state_root: str, k: int = 10) -> DataFrame:
    """Current top-k reviewers per group from the maintained counts."""
    counts = maintained.current(
        spark, f"{state_root}/reviewer_counts", ["group_name", "customer_id"]
    )
    return reports._top_k(
        counts.select("group_name", "customer_id", F.col("n_reviews").cast("long")),
        ["group_name"],
        [F.col("n_reviews").desc(), F.col("customer_id").asc_nulls_last()],
        k,
        pos="_pos",
    ).drop("_pos")


def maintain_rating_pairs(reviews: DataFrame, state_root: str) -> None:
    """Keep the distinct (asin, date, rating) pairs seen so far.

    Each pair's first sighting is emitted once (deduplication state, no
    watermark, so a review of any age still adds its pair).
    """
    pairs = (
        reviews.where(F.col("asin").isNotNull())
        .select("asin", "review_date", "rating")
        .groupBy("asin", "review_date", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    maintained.run_to_end(
        pairs, f"{state_root}/rating_pairs", f"{state_root}/checkpoints/rating_pairs"
    )


def rating_curves(spark: SparkSession, state_root: str) -> DataFrame:
    """Current running-average curves, revised for every late pair."""
    pairs = maintained.current(
        spark, f"{state_root}/rating_pairs", ["asin", "review_date", "rating"]
    )
    return reports.rating_evolution(pairs.select("asin", "review_date", "rating"))
