"""Corpus jobs over a folder of tables: each reads, applies one operator, reports.

The tables are ``documents`` (doc_id, text, lang, source, n_chars) and
``labels`` (doc_id, quality, toxic).  Spans are reported as
``kind:start:end``, joined by commas, with a checksum over the basic kinds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (
    collocations,
    exact_dedup,
    infill,
    jaccard_join,
    line_dedup,
    mixing,
    packing,
    pii,
    quality_rules,
    secrets,
    sharding,
    toxicity,
)
from shelfline.llm.common import read_table


def _joined(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _span_report(docs: DataFrame, column: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the basic kinds, their checksum, and all spans of a text."""
    spans = F.col(column)
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return docs.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    found = secrets.find_secrets(read_table(spark, root, "documents"))
    return _span_report(found, "secrets", secrets.BASE_KINDS)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    found = pii.find_personal_data(read_table(spark, root, "documents"))
    return _span_report(found, "pii", ("email", "ip", "card", "phone"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents")
    rules = quality_rules.fit_rules(docs, read_table(spark, root, "labels"))
    return quality_rules.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule",
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.mark_exact_copies(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document piece in training sequences."""
    return packing.pack(read_table(spark, root, "documents"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word sequences."""
    return jaccard_join.near_copy_groups(read_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    docs = read_table(spark, root, "documents")
    return line_dedup.delete_repeated_runs(docs).select("doc_id", "n_deleted", "text")


def filled_middles(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged for fill-in-middle training, with checksums."""
    output, form = F.col("output"), F.col("form")
    return infill.fill_in_middle(read_table(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(infill.restored(output, form), 256).alias("restored_sha256"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in eight shards of equal bytes.

    Such shards move documents when their number changes, so ``grown_shard``,
    the place with one more shard, is NULL.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, root, "documents").withColumn("text_crc32", checksum)
    return sharding.deal_into_shards(docs).select(
        "doc_id", "size", "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int"), "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations.find_collocations(read_table(spark, root, "documents"))
