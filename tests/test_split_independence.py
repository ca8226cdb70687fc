"""Parsed results do not depend on bucket width or input partitioning."""

from __future__ import annotations

from compare import data_dir, diff, spark_rows
from shelfline import jobs
from shelfline.plans import normalize as norm
from shelfline.plans.ingest import ParsedDump


def test_bucket_width_and_partitions_do_not_change_results(spark):
    ml = jobs.read_table(spark, data_dir("sf0.001"), "meta_lines")
    wide = ParsedDump(ml, bucket_width=1 << 22)
    narrow = ParsedDump(ml.repartition(5), bucket_width=7)
    for build in (
        lambda d: d.reviews(),
        lambda d: d.kept,
        lambda d: d.nodes(),
        lambda d: norm.dedupe_products(d),
        lambda d: norm.flatten_reviews(d),
    ):
        a = spark_rows(build(wide))[1]
        b = spark_rows(build(narrow))[1]
        assert diff(a, b) is None, diff(a, b)
