"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes the documents that the stage before kept and returns
documents again; the last returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import jaccard_join, line_dedup, mixing, packing, quality_rules
from shelfline.llm.common import n_words, read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, learned from the labels, do not reject."""
    rules = quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judge_quality(docs, rules).where("kept").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line runs that an earlier one has; emptied ones go."""
    cut = line_dedup.delete_repeated_runs(docs)
    return (
        cut.where((F.col("n_deleted") == 0) | (n_words(F.col("text")) > 0))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id.

    Rows that repeat an id stay or go together.
    """
    groups = jaccard_join.near_copy_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixing.mix(docs).select(*COLUMNS, times.alias("_copy")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sequence and offset of every piece of the documents' tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_bad_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
