"""Normalisation: the five catalog tables from a parsed dump.

First-record-wins choices (products by ASIN, categories by id) are
aggregations of ``min(struct(order, values...))``: a hash aggregate with
partial aggregation, so a key repeated in a third of the records still
collapses map-side before the shuffle.  Ids come from ``number_rows``, a
bucketed prefix count over dump order, so they are consecutive and do not
depend on how the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.plans.ingest import ParsedDump, kept_asins, similar_mentions

PRODUCT_COLUMNS = [
    "product_id",
    "asin",
    "title",
    "group_name",
    "salesrank",
    "n_categories",
    "n_reviews",
    "n_low_ratings",
    "avg_rating",
]
REVIEW_COLUMNS = [
    "review_id",
    "asin",
    "customer_id",
    "review_date",
    "rating",
    "votes",
    "helpful",
]


def first_per_key(df: DataFrame, key: str | list[str], order: list[str], values: list[str]) -> DataFrame:
    """For each key, the ``values`` of its row that is first in ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    first = F.min(
        F.struct(*[F.col(c) for c in order], *[F.col(c).alias(c) for c in values])
    ).alias("_first")
    return df.groupBy(*keys).agg(first).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in values]
    )


def assign_product_ids(dump: ParsedDump, start: Column | int = 1) -> DataFrame:
    """Kept records numbered from ``start`` in dump order: record_line_id, asin, product_id."""
    return dump.numbered_records(start).select("record_line_id", "asin", "product_id")


def dedupe_products(dump: ParsedDump, start: Column | int = 1) -> DataFrame:
    """The products table: the first record of every non-NULL ASIN."""
    numbered = dump.numbered_records(start).where(F.col("asin").isNotNull())
    values = [c for c in PRODUCT_COLUMNS if c != "asin"]
    return first_per_key(numbered, "asin", ["record_line_id"], values).select(
        *PRODUCT_COLUMNS
    )


def flatten_reviews(dump: ParsedDump, start: Column | int = 1) -> DataFrame:
    """The reviews table: every review line of every kept record, numbered in dump order."""
    return dump.numbered_reviews(start).select(*REVIEW_COLUMNS)


def category_edges(dump: ParsedDump, *, chain_paths: bool = True) -> DataFrame:
    """Every category node occurrence with the parent it is read with."""
    return dump.nodes(chain_paths=chain_paths).select(
        "record_line_id", "path_pos", "node_pos", "category_id", "name", "parent_id"
    )


def dedupe_categories(edges: DataFrame) -> DataFrame:
    """The categories table: name and parent of each id's first occurrence."""
    return first_per_key(
        edges,
        "category_id",
        ["record_line_id", "path_pos", "node_pos"],
        ["name", "parent_id"],
    )


def link_product_categories(dump: ParsedDump) -> DataFrame:
    """product_categories: each record linked to the last node of each path."""
    return (
        dump.paths()
        .where(F.size("nodes") > 0)
        .select("asin", F.element_at("nodes", -1)["id"].alias("category_id"))
        .distinct()
    )


def link_similar_products(dump: ParsedDump) -> DataFrame:
    """product_similar: distinct listed pairs whose target is a kept record's ASIN.

    Pairs are made distinct before the semi-join so repeated mentions never
    reach the shuffle twice; a hot target ASIN is split by adaptive skew-join
    handling.
    """
    pairs = similar_mentions(dump.kept).distinct()
    targets = kept_asins(dump.kept).withColumnRenamed("asin", "similar_asin")
    return pairs.join(targets, "similar_asin", "left_semi").select(
        "asin", "similar_asin"
    )


def summarize_products(dump: ParsedDump) -> DataFrame:
    """Per kept record: number of paths, reviews, low ratings and mean rating."""
    return dump.kept.select(
        "record_line_id",
        "asin",
        "n_categories",
        "n_reviews",
        "n_low_ratings",
        "avg_rating",
    )


def build_catalog(dump: ParsedDump, *, chain_paths: bool = True) -> dict[str, DataFrame]:
    """All five catalog tables from one parsed dump."""
    return {
        "products": dedupe_products(dump),
        "reviews": flatten_reviews(dump),
        "categories": dedupe_categories(category_edges(dump, chain_paths=chain_paths)),
        "product_categories": link_product_categories(dump),
        "product_similar": link_similar_products(dump),
    }
