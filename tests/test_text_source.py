"""Reading raw dump text files gives the same lines as the line table."""

from __future__ import annotations

import gzip
import os

import pytest

from dumps import EDGE_DUMP, dump_rows
from shelfline.sources.dump import read_dump_files


@pytest.mark.parametrize("crlf", [False, True])
@pytest.mark.parametrize("gz", [False, True])
def test_text_files_round_trip(spark, scratch, crlf, gz):
    folder = os.path.join(scratch, "dump")
    os.makedirs(folder)
    texts = [EDGE_DUMP, EDGE_DUMP.replace("Id:   ", "Id:   1")]
    expected, offset = [], 0
    for i, text in enumerate(texts):
        name = f"part-{i}.txt" + (".gz" if gz else "")
        data = text.replace("\n", "\r\n") if crlf else text
        raw = data.encode("utf-8")
        with (gzip.open if gz else open)(os.path.join(folder, name), "wb") as f:
            f.write(raw)
        # A file ending in a newline has no empty last line.
        lines = dump_rows(text.rstrip("\n"), name, offset, crlf)
        expected += lines
        offset += len(lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        got = read_dump_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_id, os.path.basename(r.file_name), r.line_no, bytes(r.line)) for r in got) == expected


def test_load_from_text_equals_load_from_lines(spark, scratch):
    from compare import data_dir
    from shelfline import jobs
    from shelfline.plans.pipeline import load_catalog, load_catalog_from_text
    from shelfline.sources.dump import write_dump_files

    lines = jobs.read_table(spark, data_dir("sf0.001"), "meta_lines")
    folder = os.path.join(scratch, "text")
    write_dump_files(lines, folder)
    from_text = load_catalog_from_text(spark, os.path.join(folder, "*", "*.txt"), os.path.join(scratch, "a"))
    from_lines = load_catalog(lines, os.path.join(scratch, "b"))
    assert sorted(map(tuple, from_text.collect())) == sorted(map(tuple, from_lines.collect()))
    from shelfline.sources import catalog_store as store

    a = store.read_catalog(spark, os.path.join(scratch, "a"))
    b = store.read_catalog(spark, os.path.join(scratch, "b"))
    for name in a:
        assert sorted(map(tuple, a[name].collect())) == sorted(map(tuple, b[name].collect())), name


def test_files_with_equal_names_stay_apart(spark, scratch):
    from shelfline.plans.ingest import ParsedDump

    for year, text in (("2001", "Id:   1\nASIN: a\n"), ("2002", "salesrank: 77\nId:   2\nASIN: b\n")):
        os.makedirs(os.path.join(scratch, year))
        with open(os.path.join(scratch, year, "dump.txt"), "w") as f:
            f.write(text)
    kept = ParsedDump(read_dump_files(spark, os.path.join(scratch, "*", "dump.txt"))).kept
    assert sorted((r.asin, r.salesrank) for r in kept.collect()) == [("a", None), ("b", None)]
