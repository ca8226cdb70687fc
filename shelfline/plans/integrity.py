"""Catalog integrity: constraint checks and cascading deletes.

The catalog has no database to enforce its keys, so ``check_integrity``
counts violations of every constraint the tables declare, and the delete
jobs remove dependent rows the way cascading foreign keys would.  Checks are
aggregations and anti-joins; deletes are anti-joins against the set of
removed keys, so both stay distributed however large the tables are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.plans.diagnostics import (
    MAX_ASIN_LENGTH,
    MAX_CUSTOMER_ID_LENGTH,
    MAX_GROUP_NAME_LENGTH,
)
from shelfline.plans.reports import category_ancestors

Catalog = dict[str, DataFrame]


def _counts(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One pass over ``df`` computing several counts, then one row per count."""
    agg = df.agg(*[c.cast("long").alias(f"_{i}") for i, (_, c) in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), F.col(f"_{i}").alias("n_violations"))
            for i, (rule, _) in enumerate(rules)
        ]
    )
    return agg.select(F.lit(table).alias("table_name"), F.inline(rows))


def _pk(cols: list[str]) -> Column:
    """Rows with a NULL key part plus rows beyond the first per non-NULL key."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return F.count_if(any_null) + (
        F.count_if(~any_null) - F.count_distinct(*[F.col(c) for c in cols])
    )


def _fk(df: DataFrame, col: str, ref: DataFrame, ref_col: str, table: str, rule: str) -> DataFrame:
    """Non-NULL values of ``df.col`` with no match in ``ref.ref_col``.

    Values are counted before the join, so a key that most rows have is one row
    there.  The referenced keys always get the same name, so every check against
    the same table plans the same key set and Spark computes it once.
    """
    keys = ref.select(F.col(ref_col).alias("_ref_key")).distinct()
    values = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        values.join(keys, values["_value"] == keys["_ref_key"], "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_violations"))
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "n_violations")
    )


def _too_long(col: str, limit: int) -> Column:
    return F.count_if(F.length(col) > limit)


def check_integrity(cat: Catalog, within: Catalog | None = None) -> DataFrame:
    """Violation counts of all 23 catalog constraints, zeros included.

    ``within`` is the catalog that references lead to, where ``cat`` holds only
    rows that are added to it.  Columns: table_name, rule, n_violations.
    """
    p, r, c = cat["products"], cat["reviews"], cat["categories"]
    all_products, all_categories = (within or cat)["products"], (within or cat)["categories"]
    pc, ps = cat["product_categories"], cat["product_similar"]
    parts = [
        _counts(
            p,
            "products",
            [
                ("pk", _pk(["asin"])),
                ("nn_title", F.count_if(F.col("title").isNull())),
                ("nn_group_name", F.count_if(F.col("group_name").isNull())),
                ("len_asin", _too_long("asin", MAX_ASIN_LENGTH)),
                ("len_group_name", _too_long("group_name", MAX_GROUP_NAME_LENGTH)),
            ],
        ),
        _counts(
            c,
            "categories",
            [
                ("pk", _pk(["category_id"])),
                ("nn_name", F.count_if(F.col("name").isNull())),
            ],
        ),
        _fk(c, "parent_id", all_categories, "category_id", "categories", "fk_parent"),
        _counts(
            pc,
            "product_categories",
            [
                ("pk", _pk(["asin", "category_id"])),
                ("len_asin", _too_long("asin", MAX_ASIN_LENGTH)),
            ],
        ),
        _fk(pc, "asin", all_products, "asin", "product_categories", "fk_asin"),
        _fk(pc, "category_id", all_categories, "category_id", "product_categories", "fk_category"),
        _counts(
            ps,
            "product_similar",
            [
                ("pk", _pk(["asin", "similar_asin"])),
                ("len_asin", _too_long("asin", MAX_ASIN_LENGTH)),
                ("len_similar_asin", _too_long("similar_asin", MAX_ASIN_LENGTH)),
                ("no_self_edge", F.count_if(F.col("asin") == F.col("similar_asin"))),
            ],
        ),
        _fk(ps, "asin", all_products, "asin", "product_similar", "fk_asin"),
        _fk(ps, "similar_asin", all_products, "asin", "product_similar", "fk_similar_asin"),
        _counts(
            r,
            "reviews",
            [
                ("pk", _pk(["review_id"])),
                ("nn_review_date", F.count_if(F.col("review_date").isNull())),
                ("len_asin", _too_long("asin", MAX_ASIN_LENGTH)),
                ("len_customer_id", _too_long("customer_id", MAX_CUSTOMER_ID_LENGTH)),
            ],
        ),
        _fk(r, "asin", all_products, "asin", "reviews", "fk_asin"),
    ]
    return reduce(DataFrame.unionByName, parts)


def delete_products_cascade(cat: Catalog, doomed: DataFrame) -> Catalog:
    """Remove the products whose ``asin`` is in ``doomed`` and all that depends on them.

    Their reviews, category links and similarity edges in both directions go
    too; categories stay.
    """
    keys = doomed.select("asin").where(F.col("asin").isNotNull()).distinct()
    targets = keys.withColumnRenamed("asin", "similar_asin")
    return {
        "products": cat["products"].join(keys, "asin", "left_anti"),
        "reviews": cat["reviews"].join(keys, "asin", "left_anti"),
        "categories": cat["categories"],
        "product_categories": cat["product_categories"].join(keys, "asin", "left_anti"),
        "product_similar": cat["product_similar"]
        .join(keys, "asin", "left_anti")
        .join(targets, "similar_asin", "left_anti")
        .select(*cat["product_similar"].columns),
    }


def delete_categories_cascade(cat: Catalog, roots: DataFrame) -> Catalog:
    """Remove the categories in ``roots`` (``category_id``), their subtrees and links."""
    root_ids = roots.select(F.col("category_id").alias("ancestor_id")).distinct()
    doomed = (
        category_ancestors(cat["categories"])
        .join(root_ids, "ancestor_id", "left_semi")
        .select("category_id")
        .distinct()
    )
    out = dict(cat)
    out["categories"] = cat["categories"].join(doomed, "category_id", "left_anti")
    out["product_categories"] = cat["product_categories"].join(
        doomed, "category_id", "left_anti"
    ).select(*cat["product_categories"].columns)
    return out


def row_counts(cat: Catalog, names: list[str] | None = None) -> DataFrame:
    """One row per table: table_name, n_rows."""
    names = names or list(cat)
    parts = [
        cat[n].agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("table_name"), "n_rows"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def delete_cascade(
    cat: Catalog, asins: DataFrame | None = None, category_ids: DataFrame | None = None
) -> Catalog:
    """Delete products (``asin`` column) and/or categories (``category_id``) with dependents.

    Products go with their reviews, links and edges in both directions;
    categories go with their subtrees and links.  Either argument may be
    omitted.
    """
    out = dict(cat)
    if asins is not None:
        out = delete_products_cascade(out, asins)
    if category_ids is not None:
        out = delete_categories_cascade(out, category_ids)
    return out
