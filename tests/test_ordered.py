"""Bucketed numbering and forward fill against brute force, across bucket widths."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfline.operators.ordered import bucket_of, choose_bucket_layout, fill_forward, number_rows


@pytest.fixture(scope="module")
def data(spark):
    rng = random.Random(7)
    keys = sorted(rng.sample(range(100_000), 3000))
    rows = [(k, rng.choice([None, None, None, rng.randint(0, 9)])) for k in keys]
    return rows, spark.createDataFrame(rows, "k long, v int").repartition(7)


@pytest.mark.parametrize("width", [64, 1 << 20])
def test_number_rows(data, width):
    rows, df = data
    got = {r.k: r.n for r in number_rows(df, "k", "n", start=10, bucket_width=width).collect()}
    assert got == {k: 10 + i for i, (k, _) in enumerate(rows)}


@pytest.mark.parametrize("width", [64, 1 << 20])
@pytest.mark.parametrize("inclusive", [True, False])
def test_fill_forward(data, width, inclusive):
    rows, df = data
    expected, last = {}, None
    for k, v in rows:
        if inclusive and v is not None:
            last = v
        expected[k] = last
        if not inclusive and v is not None:
            last = v
    got = {
        r.k: r.f
        for r in fill_forward(df, "k", F.col("v"), "f", inclusive=inclusive, bucket_width=width).collect()
    }
    assert got == expected


def test_tasks_hold_no_more_lines_of_a_longer_dump(spark):
    for n in (5_000_000, 40_000_000):
        keys = spark.range(n)
        width, partitions = choose_bucket_layout(keys, "id")
        starts = spark.range(0, n, width).repartition(partitions, bucket_of("id", width))
        fullest = starts.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] * width
        assert fullest <= 1_000_000, (n, width, partitions)
