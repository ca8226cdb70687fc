"""Bring a catalog up to date with a newer dump of the same products.

A merge only adds; a refresh also replaces and deletes.  Products that the dump
lists take their attributes, reviews, category links and outgoing edges from it,
products that it only marks as discontinued go with all that depends on them,
and everything else stays.

What stays is not written again: each table finds the stored files that lose
rows, writes what is left of them together with the new rows, and keeps all
others.  Which product an old row belongs to decides, so a hot product's rows
are looked up like any others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.plans.ingest import ParsedDump, kept_asins, similar_mentions
from shelfline.plans.normalize import (
    category_edges,
    dedupe_categories,
    dedupe_products,
    flatten_reviews,
    link_product_categories,
)
from shelfline.plans.pipeline import commit_change, dump_token, reject_bad_records
from shelfline.session import checkpoint_root
from shelfline.sources import catalog_store as store
from shelfline.sources.dump import LATIN1

Keep = Callable[[DataFrame], DataFrame]


def _settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored, as several tables are compared with it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _not_of(keys: DataFrame) -> Keep:
    return lambda rows: rows.join(keys, "asin", "left_anti")


def refreshed_products(dump: ParsedDump, old: DataFrame) -> DataFrame:
    """The listed products that are new or differ from the catalog's row.

    Products of the catalog keep their product_id, the lowest where several share
    an ASIN; new ones continue after the largest.
    """
    last = old.agg(F.max("product_id")).first()[0] or 0
    ids = old.groupBy("asin").agg(F.min("product_id").alias("_old_id"))
    listed = (
        dedupe_products(dump, start=last + 1)
        .join(ids, "asin", "left")
        .withColumn("product_id", F.coalesce("_old_id", "product_id"))
        .select(*old.columns)
    )
    new, stored = listed.alias("new"), old.alias("old")
    same = F.col("new.asin") == F.col("old.asin")
    for c in old.columns:
        same &= F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
    return new.join(stored, same, "left_anti")


def refresh_catalog(meta_lines: DataFrame, root: str, *, encoding: str = LATIN1) -> DataFrame:
    """Refresh the committed catalog under ``root`` from a dump.

    A product is listed if a kept record has its ASIN, and discontinued if only
    dropped records do.  Edges stay or are added only if their target is a
    product of the result.  Categories with a new id are added, others keep their
    row.  Rows without an ASIN match nothing: they stay in the catalog and are not
    taken from the dump.  Reviews taken from the dump are numbered after those that
    stay, so refreshing again gives the same tables; if no other change came
    between, it is not even begun.  A dump with a record that breaks a load rule
    raises ``LoadRejected`` and changes nothing.  Returns ``product_overview``.
    """
    spark = meta_lines.sparkSession
    base = store.latest_commit(spark, root)
    cat = store.read_catalog(spark, root) if base is None else store.open_commit(spark, root, base)
    token = dump_token(meta_lines)
    if base.get("refreshed") == token:
        return product_overview(cat)
    dump = ParsedDump(meta_lines, encoding).persist()
    try:
        reject_bad_records(dump)
        listed = _settled(kept_asins(dump.kept))
        named = _settled(dump.summary.where("asin IS NOT NULL").select("asin").distinct())
        gone = named.join(listed, "asin", "left_anti")
        old = cat["products"]
        changed = _settled(refreshed_products(dump, old))
        repeated = old.groupBy("asin").agg(F.min("product_id").alias("_least"), F.count("asin").alias("_n"))
        repeated = repeated.where("_n > 1").select(F.col("asin").alias("_asin"), "_least")
        targets = _settled(
            old.select("asin").union(listed).distinct().join(gone, "asin", "left_anti")
            .withColumnRenamed("asin", "similar_asin")
        )
        existing = lambda rows: rows.join(targets, "similar_asin", "left_semi")
        later = (F.col("asin") == F.col("_asin")) & (F.col("product_id") > F.col("_least"))
        replaced = gone.union(changed.select("asin"))
        keep: dict[str, Keep] = {
            "products": lambda rows: _not_of(replaced)(rows).join(repeated, later, "left_anti"),
            "reviews": _not_of(named),
            "product_categories": _not_of(named),
            "product_similar": lambda rows: existing(_not_of(named)(rows)),
        }
        last_review = keep["reviews"](cat["reviews"]).agg(F.max("review_id")).first()[0] or 0
        new = {
            "products": changed,
            "reviews": flatten_reviews(dump, start=last_review + 1).where("asin IS NOT NULL"),
            "product_categories": link_product_categories(dump).where("asin IS NOT NULL"),
            "product_similar": existing(similar_mentions(dump.kept).where("asin IS NOT NULL").distinct()),
            "categories": dedupe_categories(category_edges(dump)).join(
                cat["categories"].select("category_id"), "category_id", "left_anti"
            ),
        }
        files = {n: store.changed_files(cat[n], f) for n, f in keep.items()}
        for n, f in keep.items():
            left = f(store.rows_of_files(cat[n], files[n])).select(*cat[n].columns)
            new[n] = left.unionByName(new[n].select(*cat[n].columns))
        # The dump's rules and the joins above cover the constraints; what old rows
        # may break is no reason to refuse a refresh.
        after = commit_change(spark, root, base, new, files, check=False, refreshed=token)
    finally:
        dump.unpersist()
    return product_overview(after)


def product_overview(cat: dict[str, DataFrame]) -> DataFrame:
    """Each product with the number of its reviews, distinct links and distinct edges."""
    count = lambda rows, name: rows.groupBy("asin").agg(F.count(F.lit(1)).alias(name))
    return (
        cat["products"]
        .select("asin", "title", "group_name", "salesrank")
        .join(count(cat["reviews"], "n_reviews"), "asin", "left")
        .join(count(cat["product_categories"].distinct(), "n_categories"), "asin", "left")
        .join(count(cat["product_similar"].distinct(), "n_similar"), "asin", "left")
        .fillna(0, ["n_reviews", "n_categories", "n_similar"])
    )
