"""Spark-native ingest and analytics for product catalogs and customer reviews.

The package turns a raw, multi-line product metadata dump into five checked
catalog tables (products, reviews, categories, product_categories and
product_similar) and answers reports over them.  Every job is a function from
DataFrames to DataFrames built from Spark's own expressions, so Catalyst
plans it and the work is partitioned and shuffled by Spark.

Layout:

- ``functions``: column expressions (white space, tokens, integer parsing,
  truncated means).
- ``operators``: reusable distributed building blocks (ordered numbering and
  forward fill over a global order, ancestor closure, size-checked broadcast).
- ``sources``: the dump reader and the catalog store (Parquet, CSV).
- ``plans``: the jobs themselves: ingest, normalisation, integrity, reports,
  diagnostics, approximate reports and the load pipelines.
- ``streaming``: Structured Streaming versions of the maintained results.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
