"""Streaming jobs: a stop and restart gives the batch answer, with late rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import data_dir, diff, spark_rows
from dumps import EDGE_DUMP, dump_rows, META_LINES_DDL
from shelfline import jobs
from shelfline.plans import reports
from shelfline.streaming import dump as stream_dump
from shelfline.streaming import reviews as stream_reviews

CHUNKS = 4


def _write_chunks(reviews, folder, parts):
    """Write review_id ranges ``parts`` of the reviews as separate chunk folders."""
    lo, hi = reviews.agg(F.min("review_id"), F.max("review_id")).first()
    step = (hi - lo) // CHUNKS + 1
    for i in parts:
        chunk = reviews.where(
            (F.col("review_id") >= lo + i * step) & (F.col("review_id") < lo + (i + 1) * step)
        )
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"chunk-{i:03d}"))


def test_review_streams_survive_restart(spark, scratch):
    root = data_dir("sf0.001")
    reviews = jobs.read_table(spark, root, "reviews")
    products = jobs.read_table(spark, root, "products")
    source = os.path.join(scratch, "src")
    state = os.path.join(scratch, "state")
    glob = os.path.join(source, "*", "*.parquet")
    _write_chunks(reviews, source, [0, 1])
    stream_reviews.maintain_product_measures(stream_reviews.review_stream(spark, glob), state)
    stream_reviews.maintain_reviewer_counts(stream_reviews.review_stream(spark, glob), products, state)
    stream_reviews.maintain_rating_pairs(stream_reviews.review_stream(spark, glob), state)
    _write_chunks(reviews, source, [2, 3])
    for _ in range(2):  # a rerun with nothing new changes nothing
        stream_reviews.maintain_product_measures(stream_reviews.review_stream(spark, glob), state)
        stream_reviews.maintain_reviewer_counts(stream_reviews.review_stream(spark, glob), products, state)
        stream_reviews.maintain_rating_pairs(stream_reviews.review_stream(spark, glob), state)

    measures = stream_reviews.product_measures(spark, state)
    expected = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("rating") <= 2).alias("n_low_ratings"),
        F.avg("rating").alias("avg_rating"),
    )
    assert diff(spark_rows(measures)[1], spark_rows(expected)[1]) is None
    top = stream_reviews.top_reviewers(spark, state)
    assert diff(
        spark_rows(top)[1], spark_rows(reports.top_reviewers_by_group(reviews, products))[1]
    ) is None
    curves = stream_reviews.rating_curves(spark, state)
    assert diff(spark_rows(curves)[1], spark_rows(reports.rating_evolution(reviews))[1]) is None


def test_dump_stream_matches_full_load_with_late_targets(spark, scratch):
    # The second file lists 001 as similar to 004, which only the third file holds.
    second = "Id: 5\nASIN: 005\n  title: Later\n  group: Book\n  similar: 1  004\n"
    third = "Id: 6\nASIN: 004\n  title: Target\n  group: Book\n  similar: 1  005\n"
    files = [("f0.txt", EDGE_DUMP), ("f1.txt", second), ("f2.txt", third)]
    source = os.path.join(scratch, "src")
    offset = 0
    all_rows = []
    for i, (name, text) in enumerate(files):
        rows = dump_rows(text, name, offset)
        offset += len(rows)
        all_rows += rows
        spark.createDataFrame(rows, META_LINES_DDL).coalesce(1).write.parquet(
            os.path.join(source, f"file-{i:03d}")
        )
        if i == 1:  # stop after two files, restart later
            stream_dump.stream_load(
                spark, os.path.join(source, "*", "*.parquet"),
                os.path.join(scratch, "state"), os.path.join(scratch, "catalog"),
                refresh_every=1,
            ).collect()
    got = stream_dump.stream_load(
        spark, os.path.join(source, "*", "*.parquet"),
        os.path.join(scratch, "state"), os.path.join(scratch, "catalog"),
    )
    from shelfline.plans.pipeline import load_catalog

    full = load_catalog(
        spark.createDataFrame(all_rows, META_LINES_DDL), os.path.join(scratch, "full")
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    from shelfline.sources import catalog_store as store

    edges = store.read_catalog(spark, os.path.join(scratch, "catalog"))["product_similar"]
    assert {("005", "004"), ("004", "005")} <= {tuple(r) for r in edges.collect()}


def test_compaction_keeps_the_current_table(spark, scratch):
    from shelfline.streaming import maintained

    root = data_dir("sf0.001")
    reviews = jobs.read_table(spark, root, "reviews")
    source = os.path.join(scratch, "src")
    state = os.path.join(scratch, "state")
    glob = os.path.join(source, "*", "*.parquet")
    _write_chunks(reviews, source, [0, 1])
    stream_reviews.maintain_product_measures(stream_reviews.review_stream(spark, glob), state)
    before = spark_rows(stream_reviews.product_measures(spark, state))[1]
    assert maintained.compact(spark, f"{state}/product_measures", ["asin"]) is not None
    assert diff(spark_rows(stream_reviews.product_measures(spark, state))[1], before) is None
    _write_chunks(reviews, source, [2, 3])
    stream_reviews.maintain_product_measures(stream_reviews.review_stream(spark, glob), state)
    expected = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("rating") <= 2).alias("n_low_ratings"),
        F.avg("rating").alias("avg_rating"),
    )
    assert diff(spark_rows(stream_reviews.product_measures(spark, state))[1], spark_rows(expected)[1]) is None
    maintained.compact(spark, f"{state}/product_measures", ["asin"])
    assert diff(spark_rows(stream_reviews.product_measures(spark, state))[1], spark_rows(expected)[1]) is None
