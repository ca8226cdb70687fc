"""Dump diagnostics: what a load would drop, merge or reject, and why.

These jobs read the same parsed dump as the load and explain its choices:
repeated ASINs (first record wins), similar-product references to unknown
ASINs (dropped), category ids seen with several names or parents (first
occurrence wins), and records that would abort the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import parse_int, token
from shelfline.plans.ingest import ParsedDump, kept_asins, similar_mentions
from shelfline.plans.normalize import category_edges, first_per_key
from shelfline.sources import dump as d

# Load-aborting rules, by name.
RULE_REVIEW_SHORT = "review_short"
RULE_REVIEW_NUMBER = "review_number"
RULE_REVIEW_DATE = "review_date"
RULE_EMPTY_PATH = "empty_path"
RULE_NO_TITLE = "no_title"
RULE_NO_GROUP = "no_group"
RULE_SELF_EDGE = "self_edge"
RULE_LONG_KEY = "long_key"

# Length limits of the catalog's key and label columns, in characters.
MAX_ASIN_LENGTH = 20
MAX_CUSTOMER_ID_LENGTH = 20
MAX_GROUP_NAME_LENGTH = 50


def duplicate_asin_records(dump: ParsedDump) -> DataFrame:
    """ASINs with several kept records: how many, the first, and later reviews."""
    kept = dump.kept.where(F.col("asin").isNotNull())
    first = F.min(F.struct("record_line_id", "n_reviews")).alias("_first")
    return (
        kept.groupBy("asin")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            first,
            F.sum("n_reviews").cast("long").alias("_all_reviews"),
        )
        .where(F.col("n_records") > 1)
        .select(
            "asin",
            "n_records",
            F.col("_first.record_line_id").alias("first_record_line_id"),
            (F.col("_all_reviews") - F.col("_first.n_reviews")).cast("long").alias(
                "later_reviews"
            ),
        )
    )


def dangling_similar_edges(dump: ParsedDump) -> DataFrame:
    """Listed similar pairs whose target is no kept record's ASIN, with mention counts.

    Mentions are counted per pair first (partial aggregation), then the counted
    pairs are anti-joined with the kept ASINs.
    """
    counted = similar_mentions(dump.kept).groupBy("asin", "similar_asin").agg(
        F.count(F.lit(1)).alias("n_mentions")
    )
    targets = kept_asins(dump.kept).withColumnRenamed("asin", "similar_asin")
    return counted.join(targets, "similar_asin", "left_anti").select(
        "asin", "similar_asin", "n_mentions"
    )


def category_conflicts(dump: ParsedDump) -> DataFrame:
    """Category ids read with more than one name or parent, and the kept values."""
    edges = category_edges(dump)
    kept = first_per_key(
        edges,
        "category_id",
        ["record_line_id", "path_pos", "node_pos"],
        ["name", "parent_id"],
    )
    counts = edges.groupBy("category_id").agg(
        F.count_distinct("name").alias("n_names"),
        (
            F.count_distinct("parent_id")
            + F.max(F.col("parent_id").isNull().cast("long"))
        ).alias("n_parents"),
    )
    return (
        counts.where((F.col("n_names") > 1) | (F.col("n_parents") > 1))
        .join(kept, "category_id")
        .select(
            "category_id",
            F.col("n_names").cast("long"),
            F.col("n_parents").cast("long"),
            F.col("name").alias("kept_name"),
            F.col("parent_id").alias("kept_parent_id"),
        )
    )


def find_bad_records(dump: ParsedDump) -> DataFrame:
    """Every kept record that breaks a load-aborting rule, once per rule.

    Columns: record_line_id, asin, rule.
    """
    kept = dump.kept
    toks = F.col("toks")
    n, number = F.size(toks), lambda k: parse_int(token(toks, k))
    parsed_date = F.try_to_date(token(toks, 0), "yyyy-M-d")
    broken = F.array_compact(
        F.array(
            F.when(n < 9, F.lit(RULE_REVIEW_SHORT)),
            F.when(
                ((n >= 5) & number(4).isNull())
                | ((n >= 7) & number(6).isNull())
                | ((n >= 9) & number(8).isNull()),
                F.lit(RULE_REVIEW_NUMBER),
            ),
            F.when(parsed_date.isNull() | (F.year(parsed_date) < 1), F.lit(RULE_REVIEW_DATE)),
            F.when(F.length(token(toks, 2)) > MAX_CUSTOMER_ID_LENGTH, F.lit(RULE_LONG_KEY)),
        )
    )
    # Lines are tested where they are; only those that break a rule meet their record.
    review_rules = (
        dump.lines.where(F.col("kind") == d.KIND_REVIEW)
        .select("record_line_id", F.explode(broken).alias("rule"))
        .distinct()
        .join(kept.select("record_line_id", "asin"), "record_line_id")
        .select("record_line_id", "asin", "rule")
    )
    path_rules = (
        dump.paths()
        .where(F.size("nodes") == 0)
        .select("record_line_id", "asin", F.lit(RULE_EMPTY_PATH).alias("rule"))
    )
    record_rules = kept.select(
        "record_line_id",
        "asin",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(~F.col("has_title"), F.lit(RULE_NO_TITLE)),
                    F.when(~F.col("has_group"), F.lit(RULE_NO_GROUP)),
                    F.when(
                        F.array_contains("similar", F.col("asin")), F.lit(RULE_SELF_EDGE)
                    ),
                    F.when(
                        (F.length("asin") > MAX_ASIN_LENGTH)
                        | (F.length("group_name") > MAX_GROUP_NAME_LENGTH),
                        F.lit(RULE_LONG_KEY),
                    ),
                )
            )
        ).alias("rule"),
    )
    return review_rules.unionByName(path_rules).unionByName(record_rules).distinct()
