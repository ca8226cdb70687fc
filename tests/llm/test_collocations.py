"""Collocations against a version that counts every phrase in memory."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from texts import ODD, prose, table

from shelfline.llm import collocations


def expected(rows, min_count, percent, top):
    """All result rows for (lang, text) rows."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            n[lang] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    counts[lang][words[k : k + size]] += 1
    out = set()
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        best = []
        for p, a in candidates.items():
            inside = lambda q: any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= percent * a and inside(q) for q, b in candidates.items()):
                continue
            cuts = [(found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((1000 * a * n[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(best)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n[lang], -score))
    return out


def check(docs, rows, min_count, percent=100, top=2000):
    found = collocations.find_collocations(docs, min_count, percent, top).collect()
    assert {tuple(r) for r in found} == expected(rows, min_count, percent, top)
    assert len({(r.lang, r["rank"]) for r in found}) == len(found)
    return found


def corpus(spark):
    texts = [*ODD, *[prose(k, 120) for k in range(60)]]
    texts += [f"The Big Apple\tPie {w}. New York\nnew york city? É É É" for w in ("is", "was", "was", "a b")] * 9
    langs = ["en", "de", None]
    rows = [(langs[k % 3], t) for k, t in enumerate(texts)]
    nth = (F.col("doc_id") - 1).cast("int") % len(langs) + 1
    docs = table(spark, texts).withColumn("lang", F.element_at(F.array(*map(F.lit, langs)), nth))
    return docs, rows


def test_all_phrases(spark):
    docs, rows = corpus(spark)
    found = check(docs, rows, 4)
    assert {r.lang for r in found} == {"en", "de", "und"}
    assert "the big apple pie" in {r.phrase for r in found} and "big apple" not in {r.phrase for r in found}
    check(docs.repartition(5), rows, 3, percent=60, top=40)


def test_full_bitmap_and_tasks_that_emit_often(spark, monkeypatch):
    docs, rows = corpus(spark)
    full = np.full(1 << collocations.BITMAP_BITS - 3, 255, np.uint8)
    monkeypatch.setattr(collocations, "bitmap_of", lambda pairs: full)
    check(docs, rows, 5)


def test_chunks_end_with_pieces(monkeypatch):
    text = b"One two, three four.\tFive six\r\n" * 40
    whole = [list(x) for part in collocations._chunks(text) for x in collocations.words_and_pairs(part, 0)]
    monkeypatch.setattr(collocations, "CHUNK", 7)
    parts = [list(x) for part in collocations._chunks(text) for x in collocations.words_and_pairs(part, 0)]
    assert [x for x in parts if x] == [x for x in whole if x]


def test_scores_beyond_64_bits(spark):
    counts = spark.createDataFrame(
        [("x", "a", 1, 10**13), ("x", "b", 1, 10**13 - 1), ("x", "a b", 2, 10**13 - 7)], "lang string, phrase string, words int, n long"
    )
    totals = spark.createDataFrame([("x", 10**14 + 3)], "lang string, n long")
    row = collocations.scored(counts.where("words = 2"), counts, totals).first()
    assert row.score == 1000 * (10**13 - 7) * (10**14 + 3) // (10**13 * (10**13 - 1))


def test_runs_are_summed_before_they_flow_into_shorter_phrases(spark):
    runs = [("x", "a b c d e", 2)] * 3 + [("x", "a b c d f", 1), ("x", "a b", 4), ("y", "a b c", 5)]
    found = collocations.flows(spark.createDataFrame(runs, "lang string, phrase string, n long"))
    counts = {("x", "a b c d e"): 6, ("x", "a b c d f"): 1, ("x", "a b c d"): 7, ("x", "a b c"): 7, ("x", "a b"): 11}
    assert {(r.lang, r.phrase): r.n for r in found.collect()} == counts | {("y", "a b c"): 5, ("y", "a b"): 5}
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_words_and_pairs_are_counted_as_hashes(spark):
    docs = table(spark, ["one two", "One\ttwo", "two one", "three four. One"]).withColumn("lang", F.lit("x"))
    found = collocations.frequent_hashes(docs, 2)
    assert found.dtypes == [("hash", "int")]
    # "one", "two", "one two", and both words at the end of a piece.
    assert found.distinct().count() == found.count() == 5


def test_many_runs_do_not_emit_the_same_words_again(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PHRASES_PER_TASK", 400)
    texts = [" ".join(f"w{(k * k + j * j * (k + 3)) % 31}" for j in range(100)) for k in range(60)]
    full = np.full(1 << collocations.BITMAP_BITS - 3, 255, np.uint8)
    docs = table(spark, texts).withColumn("lang", F.lit("x")).coalesce(1)
    rows = collocations.count_phrases(docs, collocations.path_runs(full, 5)).collect()
    words = [r.phrase for r in rows if r.phrase and " " not in r.phrase]
    assert len(rows) > 1000 and len(words) == len(set(words)) == len({w for t in texts for w in t.split()})


def test_no_rows(spark):
    assert collocations.find_collocations(table(spark, ["x"]).limit(0)).count() == 0
    assert collocations.find_collocations(table(spark, [None, "", "one two"])).count() == 0
