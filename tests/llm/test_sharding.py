"""Shards have equal sizes, whatever the documents are like."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from texts import ODD, prose, table

from shelfline.llm import sharding


def check(docs, n_shards=8, tolerance=sharding.TOLERANCE):
    """Sizes by shard; every shard is as near its share as its documents allow."""
    rows = sharding.deal_into_shards(docs, n_shards, tolerance).collect()
    assert len(rows) == docs.count()
    shards, total = defaultdict(list), sum(r["size"] for r in rows)
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 1 and 0 <= r.shard < n_shards
        shards[r.shard].append(r)
    for members in shards.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
    sizes = [sum(r["size"] for r in shards[k]) for k in range(n_shards)]
    largest = max((r["size"] for r in rows), default=0)
    assert all(abs(s - total / n_shards) <= largest + 2 * tolerance * total / n_shards for s in sizes)
    return rows


def test_sizes_are_near_equal(spark):
    rows = check(table(spark, [*ODD, *[prose(k, 5 + k % 200) for k in range(2000)]]))
    assert len({r.shard for r in rows}) == 8
    again = sharding.deal_into_shards(table(spark, [r.text for r in sorted(rows, key=lambda r: r.doc_id)]).repartition(7))
    assert {(r.doc_id, r.shard, r.slot) for r in again.collect()} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_copies_share_a_shard_unless_they_are_too_many(spark):
    few = [prose(k % 400, 40) for k in range(2000)]
    rows = check(table(spark, few), 4, tolerance=0.05)
    assert all(len({r.shard for r in rows if r.text == t}) == 1 for t in set(few))
    check(table(spark, ["hot text"] * 1500 + few), 8)
    check(table(spark, ["same"] * 800), 8)


def test_buckets_number_a_shard_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 10)
    check(table(spark, [prose(k, 20) for k in range(500)]), 3)


def test_odd_tables(spark, scratch):
    docs = table(spark, [(1, "x"), (1, "x"), (None, None), (2, "")]).withColumns({"_nth": F.lit(5), "shard": F.lit("x")})
    rows = sharding.deal_into_shards(docs, 2).collect()
    assert len(rows) == 4 and {r["_nth"] for r in rows} == {5}
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1
    assert sharding.deal_into_shards(docs.limit(0)).count() == 0
    sharding.write_shards(sharding.deal_into_shards(docs, 2), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 4
