"""Exact deduplication that no single popular text can slow down.

Texts are equal when they are identical after every run of white space becomes
one space.  Copies are combined in three steps, each grouping by the whole
normalised text and not just by its digest:

1. every map task combines the copies it holds (partial aggregation);
2. the survivors of a text meet in one of ``salts`` groups, so the copies of a
   text that makes up a third of the corpus spread over many tasks;
3. the few salt winners of each text are combined globally.

Each document then learns its group's result by a join on the digest alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import SPACES

SALTS = 16


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct normalised text: digest, keep_id, group_size.

    ``keep_id`` is the smallest doc_id of the group (NULL ids do not count).
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("_text")).select(
        "doc_id",
        "_text",
        F.unhex(F.sha2("_text", 256)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("_salt"),
    )
    salted = texts.groupBy("digest", "_salt", "_text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return (
        salted.groupBy("digest", "_text")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .groupBy("digest")
        .agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.count(F.lit(1)).alias("_texts"),
        )
        # Different texts under one SHA-256 digest would be merged by the join
        # on digests; stop instead of giving a wrong answer.
        .withColumn(
            "group_size",
            F.when(F.col("_texts") == 1, F.col("group_size")).otherwise(
                F.raise_error(F.lit("two different texts share a SHA-256 digest"))
            ),
        )
        .drop("_texts")
    )


def mark_exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the fate of its text.

    Returns doc_id, keep_id, group_size, kept, text_sha256.  One row of each
    group is kept: that with the smallest doc_id, and one of them if rows
    repeat that id.  A NULL text counts as empty; a group without any id
    keeps one of its rows and has a NULL keep_id.
    """
    hashed = docs.select(
        "doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")
    )
    same_row = Window.partitionBy("digest", "doc_id").orderBy("digest")
    return (
        hashed.withColumn("_nth", F.row_number().over(same_row))
        .join(copy_groups(docs, salts), "digest")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_nth") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
