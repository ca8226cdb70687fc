"""The toxicity model on documents it has not seen.  All insults are made-up examples."""

from __future__ import annotations

import os

import numpy as np
from texts import ODD, prose, table

from shelfline.llm import queries, toxicity

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
INSULTS = ["idiot", "worthless", "moron", "pathetic"]


def with_word(seed, word):
    words = prose(seed, 60).split(" ")
    return " ".join(words[:20] + [word] + words[20:])


def test_kernel_matches_its_definition():
    from itertools import combinations

    def plain(a, b):
        spots = lambda w: [(tuple(w[i] for i in c), c[-1] - c[0] + 1) for c in combinations(range(len(w)), 3)]
        return sum(0.6 ** (m + n) for x, m in spots(a) for y, n in spots(b) if x == y)

    pairs = [("idiot", "idxiot"), ("abcabc", "abc"), ("moron", "motion"), ("xyz", "abc")]
    got = toxicity.subsequence_kernel(*(toxicity.letters([p[k] for p in pairs]) for k in (0, 1)))
    assert np.allclose(got, [plain(*p) for p in pairs], rtol=1e-4)


def test_disguised_insults_are_caught(spark):
    n = 400
    texts = [with_word(k, INSULTS[k % 4] if k % 3 == 0 else "lamp") for k in range(n)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k + 1, int(k % 3 == 0)) for k in range(n)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert set(INSULTS) <= set(model.landmarks)
    disguised = ["IDIOT!", "idxiot", "i d i o t", "wor-th-less", "mo*ron", "pat.hetic", "worthlesss", "idi_ot"]
    scores = toxicity.score_toxicity(table(spark, [with_word(k + 900, w) for k, w in enumerate(disguised)]), model)
    assert all(r.toxicity >= 0.3 for r in scores.collect()), [(r.doc_id, r.toxicity) for r in scores.collect()]
    clean = toxicity.score_toxicity(table(spark, [prose(k, 300) for k in range(700, 760)] + ODD), model)
    assert all(r.toxicity < 0.3 for r in clean.collect())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_full_word_cache_keeps_the_words_in_use(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(toxicity, "MAX_CACHED", 3)
    likeness = toxicity.Likeness(["idiot"])
    texts = pd.Series([b"some words before 1 2 3 4 5 and idiot", b"i d i o t and more words"] * 400)
    found = [toxicity.sentence_vectors(t, likeness, 1).max() for t in toxicity._batches(texts, likeness)]
    assert min(found) > 0.9


def test_no_labels_give_low_scores(spark):
    docs = table(spark, ODD)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {round(r.toxicity, 3) for r in toxicity.score_toxicity(docs, model).collect()} == {0.047}


def test_landmarks_cover_documents_that_others_leave():
    import pandas as pd

    # "idiot" and "moron" share their documents; "tonto" has its own few.
    rows = [(w, k, 0) for w in ("idiot", "idio", "moron") for k in range(40)]
    rows += [("tonto", k, 0) for k in range(40, 46)] + [("mesa", k, 30) for k in range(46)]
    found = pd.DataFrame(rows, columns=["word", "doc_id", "good"])
    assert toxicity.choose_landmarks(found, 46, 46) == ["moron", "idiot", "tonto"]
    assert toxicity.choose_landmarks(found.head(0), 46, 46) == []


def test_held_out_accuracy_of_each_language(spark):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet")
    labels = docs.join(spark.read.parquet(f"{TABLES}/labels.parquet"), "doc_id").select("doc_id", "lang", "toxic")
    truth = {r.doc_id: (r.lang, r.toxic) for r in labels.collect()}
    rows = [r for r in queries.toxicity_scores(spark, TABLES).collect() if r.held_out and r.doc_id in truth]
    hits = [(r.predicted, *truth[r.doc_id]) for r in rows]
    for lang in ("en", "de", "fr", "es"):
        bad = [p for p, of, t in hits if of == lang and t == 1]
        good = [p for p, of, t in hits if of == lang and t == 0]
        assert sum(bad) >= 0.8 * len(bad), (lang, sum(bad), len(bad))
        assert sum(good) <= 0.05 * len(good), (lang, sum(good), len(good))
