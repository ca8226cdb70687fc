"""Stops, retries and arbitrary file cuts never lose, repeat or mix data."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from dumps import EDGE_DUMP, META_LINES_DDL, dump_rows
from shelfline.plans import pipeline
from shelfline.sources import catalog_store as store
from shelfline.streaming import dump as stream_dump


def lines(spark, text, first_id=0):
    return spark.createDataFrame(dump_rows(text, f"dump-{first_id}.txt", first_id), META_LINES_DDL)


def rows(spark, root):
    return {n: sorted(map(str, t.collect())) for n, t in store.read_catalog(spark, root).items()}


@pytest.mark.parametrize("cut", [3, 17, 40])
def test_stream_joins_records_cut_between_files(spark, scratch, cut):
    whole = lines(spark, EDGE_DUMP).coalesce(1)
    folder = f"{scratch}/incoming"
    whole.where(f"line_id < {cut}").write.parquet(folder)
    whole.where(f"line_id >= {cut}").write.mode("append").parquet(folder)
    stream_dump.stream_load(spark, folder, f"{scratch}/state", f"{scratch}/streamed")
    pipeline.load_catalog(whole, f"{scratch}/loaded")
    assert rows(spark, f"{scratch}/streamed") == rows(spark, f"{scratch}/loaded")


def test_stream_takes_in_batches_as_they_arrive(spark, scratch):
    """Each file adds to the catalog; later targets release edges; late lines are put in their place."""
    more = EDGE_DUMP.replace("Id:   ", "Id:   9").replace("ASIN: 00", "ASIN: 09").replace("similar: 1  001", "similar: 2  001  777")
    whole = spark.createDataFrame(
        dump_rows(EDGE_DUMP, "a.txt") + dump_rows(more + "\nId: 777\nASIN: 777\n  title: t\n  group: g\n", "b.txt", 1000), META_LINES_DDL
    ).coalesce(1)
    state, target, folder = f"{scratch}/state", f"{scratch}/streamed", f"{scratch}/incoming"
    versions = []
    for low, high in ((0, 20), (20, 1015), (1030, 2000), (1015, 1030)):
        whole.where(f"line_id >= {low} AND line_id < {high}").write.mode("append").parquet(folder)
        stream_dump.stream_load(spark, folder, state, target, refresh_every=1)
        versions.append(store.table_parts(store.latest_commit(spark, target))["reviews"].folders)
    pipeline.load_catalog(whole, f"{scratch}/loaded")
    assert rows(spark, target) == rows(spark, f"{scratch}/loaded")
    # Late lines had everything loaded anew; the record that was open then was added.
    assert len(versions[-1]) == 2 and not set(versions[-1]) & set(versions[-2])
    # Nothing new: nothing is written.
    commit = store.latest_commit(spark, target)
    stream_dump.refresh_catalog(spark, state, target)
    assert store.latest_commit(spark, target) == commit


def test_stream_adds_to_stored_tables(spark, scratch):
    whole = lines(spark, EDGE_DUMP).coalesce(1)
    state = f"{scratch}/state"
    for n, part in enumerate((whole.where("line_id < 24"), whole.where("line_id >= 24"))):
        part.write.parquet(f"{state}/lines/batch_id={n}/attempt=a")
        stream_dump.advance_catalog(spark, state, f"{scratch}/streamed")
    stream_dump.refresh_catalog(spark, state, f"{scratch}/streamed")
    pipeline.load_catalog(whole, f"{scratch}/loaded")
    assert rows(spark, f"{scratch}/streamed") == rows(spark, f"{scratch}/loaded")
    parts = store.table_parts(store.latest_commit(spark, f"{scratch}/streamed"))
    assert len(parts["reviews"].folders) == 3


def test_broken_marker_is_skipped(spark, scratch):
    pipeline.load_catalog(lines(spark, EDGE_DUMP), scratch)
    before = rows(spark, scratch)
    open(f"{scratch}/_commits/{2:020d}", "w").close()
    assert rows(spark, scratch) == before
    pipeline.load_catalog(lines(spark, EDGE_DUMP), scratch)
    assert store.latest_commit(spark, scratch)["seq"] == 3 and rows(spark, scratch) == before


def test_commit_numbers_are_taken_once(spark, scratch):
    store._create_commit(spark, scratch, 1, {"version": "a"})
    with pytest.raises(Exception, match="exist"):
        store._create_commit(spark, scratch, 1, {"version": "b"})
    assert store.latest_commit(spark, scratch)["version"] == "a"


def test_failed_write_leaves_no_folder(spark, scratch):
    pipeline.load_catalog(lines(spark, EDGE_DUMP), scratch)
    tables = store.read_catalog(spark, scratch)
    broken = tables | {"reviews": tables["reviews"].withColumn("rating", tables["reviews"].rating + 0).selectExpr(
        "* EXCEPT (votes)", "CAST(raise_error('stop') AS INT) AS votes")}
    with pytest.raises(Exception, match="stop"):
        store.write_catalog(broken, scratch)
    assert len(os.listdir(f"{scratch}/versions")) == 1


def test_merging_again_after_another_merge_changes_nothing(spark, scratch):
    record = "Id:   {0}\nASIN: {0}\n  title: t\n  group: Book\n  2001-1-1  customer: c  rating: 5  votes: 1  helpful: 1\n"
    pipeline.load_catalog(lines(spark, record.format("100")), scratch)
    first, second = (lines(spark, record.format(k), int(k) * 100) for k in ("200", "300"))
    pipeline.merge_dump(first, scratch)
    pipeline.merge_dump(second, scratch)
    before = rows(spark, scratch)
    pipeline.merge_dump(first, scratch)
    assert rows(spark, scratch) == before and len(before["reviews"]) == 3


def test_reports_are_sorted_and_empty_without_reviews(spark, scratch):
    pipeline.load_catalog(lines(spark, EDGE_DUMP), f"{scratch}/catalog")
    cat = store.read_catalog(spark, f"{scratch}/catalog")
    pipeline.run_reports(cat, f"{scratch}/full")
    counts = pipeline.run_reports(cat | {"reviews": cat["reviews"].limit(0)}, f"{scratch}/none").collect()
    assert [r.n_rows for r in counts][:3] == [0, 0, 0]
    (path,) = glob.glob(f"{scratch}/full/result_query7/*.csv")
    with open(path) as f:
        table = list(csv.DictReader(f))
    order = [(r["group_name"], -int(r["n_reviews"]), r["customer_id"]) for r in table]
    assert order == sorted(order) and order
