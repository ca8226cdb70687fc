"""Fill-in-middle outputs against a plain version, and exact round trips."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F
from texts import ODD, prose, table

from shelfline.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) of one document."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(spark, rows):
    docs = table(spark, rows)
    found = infill.fill_in_middle(docs).withColumn("back", infill.restored(F.col("output"), F.col("form")))
    texts = dict(rows)
    got = found.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")
    return got


def test_outputs_and_round_trips(spark):
    texts = [*ODD, *[f" {prose(k, 7 * k)} \n" for k in range(120)], "a < b", "x<S", "<P>x", "say <M>", ">", "a <S", "P> b<"]
    got = check(spark, [(k, t) for k, t in enumerate(texts * 3, 1)])
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_blocks_do_not_matter():
    for text in [*ODD, "\n \n", "é" * 50, " a é  漢 b \U0001f600  "]:
        raw = (text or "").encode()[:3000]
        whole = infill.BlockCounts(raw)
        for size in (1, 2, 3, 7, 64):
            parts = infill.BlockCounts(raw, size)
            assert (parts.n, parts.n_chars) == (whole.n, whole.n_chars)
            for k in range(0, whole.n + 1, 1 + whole.n // 50):
                assert parts.boundary(k) == whole.boundary(k)


def test_very_long_text(spark):
    check(spark, [(k, " " * 1_500_000 + "long text é " * 100_000) for k in range(1, 5)])


def test_clashing_columns_and_no_rows(spark):
    docs = table(spark, [(1, "a b"), (None, None), (1, "a b")]).withColumns({"_cuts": F.lit(1), "n": F.lit("x")})
    rows = infill.fill_in_middle(docs).collect()
    assert [r["_cuts"] for r in rows] == [1, 1, 1] and sorted(r.n for r in rows) == [0, 2, 2]
    assert infill.fill_in_middle(docs.limit(0)).count() == 0
