"""Exact copies, near copies, source mixing and packing."""

from __future__ import annotations

import os
import zlib

import numpy as np
import plain
from pyspark.sql import functions as F
from texts import ODD, prose, table
from tokenizers import Tokenizer

from shelfline.llm import buckets, exact_dedup, jaccard_join, mixing, packing

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def edited(text, places):
    words = text.split(" ")
    for k in places:
        words[k] = "changed"
    return " ".join(words)


def test_exact_copies(spark):
    texts = [*ODD, "a  b", "a\tb", "a b ", None, *["hot text"] * 50]
    rows = exact_dedup.mark_exact_copies(table(spark, texts)).collect()
    groups: dict[str, list[int]] = {}
    for k, t in enumerate(texts, 1):
        groups.setdefault(plain.normalised(t), []).append(k)
    assert len(rows) == len(texts)
    for r in rows:
        text = plain.normalised(texts[r.doc_id - 1])
        assert (r.keep_id, r.group_size) == (min(groups[text]), len(groups[text]))
        assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == plain.sha256(text)


def test_repeated_ids_keep_one_row(spark):
    rows = exact_dedup.mark_exact_copies(table(spark, [(1, "x"), (1, "x"), (2, "x"), (None, "y"), (None, "y")])).collect()
    assert sorted((r.text_sha256, r.kept) for r in rows if r.kept) == sorted(
        (plain.sha256(t), True) for t in ("x", "y")
    )
    assert exact_dedup.mark_exact_copies(table(spark, ["x"]).limit(0)).count() == 0


def check_groups(spark, rows):
    found = jaccard_join.near_copy_groups(table(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain.near_groups(rows)


def test_near_copies_match_all_pairs(spark):
    base, other = prose(3, 160), prose(4, 60)
    texts = [*ODD, base, base.upper(), edited(base, [5, 90]), edited(base, [5, 30, 60]), edited(base, [70, 75, 100])]
    texts += [prose(k, 20) + "\n" + other for k in range(100, 130)]  # a common passage, but different texts
    texts += [edited(prose(5, 150), [k, 2 * k + 1]) for k in range(1, 40)]
    check_groups(spark, list(enumerate(texts, 1)))


def test_near_copies_of_a_table(spark):
    rows = spark.read.parquet(f"{SMALL}/documents.parquet").select("doc_id", "text").collect()
    check_groups(spark, [tuple(r) for r in rows])


def test_large_groups_are_compared_block_by_block(spark):
    base = prose(6, 120)
    rows = [(k, edited(base, [k % 97, (7 * k) % 89])) for k in range(1, 80)]
    docs = table(spark, rows)
    linkable = jaccard_join.linkable_sets(docs, jaccard_join.document_sets(docs), 5, 75).cache()
    one, many = (
        {(r.node, r.component) for r in jaccard_join.components(jaccard_join.similar_sets(linkable, 75, n)).collect()}
        for n in (1000, 10)
    )
    assert one == many and one


def test_near_copies_without_rows_or_ids(spark):
    assert jaccard_join.near_copy_groups(table(spark, ["x"]).limit(0)).count() == 0
    text = prose(8, 50)
    rows = jaccard_join.near_copy_groups(table(spark, [(None, text), (4, text), (4, text), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4)]


def test_mix_meets_targets(spark):
    texts = [prose(k, 20 + k % 90) for k in range(900)] + ["", None]
    docs = table(spark, texts, sources=["b", "a", "a", None, "c", "a", "a"])
    rows = mixing.mix(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    sizes, taken, targets = {}, {}, {}
    for r in rows:
        assert r["size"] == len(plain.words(texts[r.doc_id - 1])) and r.taken in (0, r["size"], 2 * r["size"])
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    left, weights = 1.5 * sum(sizes.values()), dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    expected, open_ = {}, set(sizes)
    while open_:
        level = (left - sum(expected.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        expected |= {s: 2 * sizes[s] for s in full} if full else {s: level * weights[s] for s in open_}
        open_ = open_ - full if full else set()
    for s in sizes:
        assert abs(targets[s] - expected[s]) < 1e-6 and abs(taken[s] - targets[s]) <= 60
    assert mixing.mix(docs.limit(0)).count() == 0


def test_sources_without_words_have_a_weight(spark):
    texts, sources = ["", *[prose(k, 10) for k in range(300)]], ["a", *["b", "c", "d"] * 100]
    docs = table(spark, texts, sources).withColumn("_source", F.lit("x"))
    targets = {r.source: round(r.target) for r in mixing.mix(docs).collect()}
    assert targets == {"a": 0, "b": 1667, "c": 833, "d": 2000}


def test_poor_texts_are_drawn_less_often(spark):
    texts = [f"{prose(k, 20)} {'#' * 300 if k % 2 else 'plain words'}" for k in range(2000)]
    docs = table(spark, texts, ["a", *["b"] * 1999])
    # Source b is taken once or twice, and what is taken twice is drawn.
    taken = [r for r in mixing.mix(docs, total_share=1.4).collect() if r.source == "b" and r.copies == 2]
    clean = sum("#" not in r.text for r in taken)
    assert len(taken) > 500 and clean > 0.65 * len(taken)


def test_sums_over_many_key_ranges(spark, monkeypatch):
    docs = table(spark, [prose(k, 30) for k in range(300)])
    whole = {tuple(r) for r in mixing.mixing_plan(docs).collect()}
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 7)
    assert {tuple(r) for r in mixing.mixing_plan(docs).collect()} == whole


def test_texts_that_the_fast_encoding_refuses():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in (" " * 2_000_000, "a" + "\n" * 1_000_000 + "b"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert packing.token_ids(text, folder).tolist() == [*ids, 0]


def test_key_rows_do_not_depend_on_how_few_keys_a_task_has():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50, 1600, 100_000):
        keys = np.sort(rng.integers(0, 2**64, n, np.uint64, endpoint=False))
        rows = buckets._rows([(7, keys, np.arange(n))], 2).to_pandas()
        assert len(rows) <= 2
        found, owners, places = buckets.opened(rows)
        assert found.tolist() == keys.tolist() and set(owners) == {7} and places.tolist() == list(range(n))


def test_packing_round_trip(spark):
    rows = [*enumerate(ODD, 1), *((k, prose(k, 5 * k)) for k in range(100, 200)), (3, "again"), (None, "no id")]
    rows += [(300, "one <|endoftext|> two<|endoftext|><|endoftext|>\nthree"), (301, "<|endoftext|>"), (302, "<|endoftext |>")]
    docs = table(spark, rows)
    placed = packing.pack(docs).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        edges = [0, *range(first, len(ids) + 1, 2048)]
        expected += [(i or -1, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in placed) == sorted(expected)
    sequences: dict[int, list] = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.02 * sum(e[3] for e in expected) / 2048 + 1
    assert packing.pack(docs.limit(0)).count() == 0
