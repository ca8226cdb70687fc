"""Fixed schemas of the five catalog tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CATALOG_SCHEMAS: dict[str, StructType] = {
    "products": _schema(
        ("product_id", LongType()),
        ("asin", StringType()),
        ("title", StringType()),
        ("group_name", StringType()),
        ("salesrank", IntegerType()),
    ),
    "reviews": _schema(
        ("review_id", LongType()),
        ("asin", StringType()),
        ("customer_id", StringType()),
        ("review_date", DateType()),
        ("rating", IntegerType()),
        ("votes", IntegerType()),
        ("helpful", IntegerType()),
    ),
    "categories": _schema(
        ("category_id", IntegerType()),
        ("name", StringType()),
        ("parent_id", IntegerType()),
    ),
    "product_categories": _schema(
        ("asin", StringType()),
        ("category_id", IntegerType()),
    ),
    "product_similar": _schema(
        ("asin", StringType()),
        ("similar_asin", StringType()),
    ),
}

# Measures a load may store with each product; optional in a catalog.
PRODUCT_MEASURES = _schema(
    ("n_categories", IntegerType()),
    ("n_reviews", IntegerType()),
    ("n_low_ratings", IntegerType()),
    ("avg_rating", DoubleType()),
)

# Sort keys a table is stored in, so Parquet row-group statistics let readers
# skip data when they look up one key.  Reviews are stored by product.
STORAGE_ORDER: dict[str, list[str]] = {
    "products": ["asin"],
    "reviews": ["asin", "review_id"],
    "categories": ["category_id"],
    "product_categories": ["asin", "category_id"],
    "product_similar": ["asin", "similar_asin"],
}

CATALOG_TABLES = list(CATALOG_SCHEMAS)
