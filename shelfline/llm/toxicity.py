"""Toxicity of texts by a support vector machine over a string kernel.

Insults are disguised by extra characters, gaps and marks.  A subsequence
kernel sees through this: a word is like an insult if it has its letters in the
same order, and each letter in between only weakens the likeness.

A kernel machine would compare every sentence with every training sentence.
Nyström's method compares it with a few landmarks instead: words, and stems that
insults are inflected from, that are much more frequent in toxic training
documents.  Each one is taken for the toxic documents that the others leave
uncovered, so that a rare language has its own.  A sentence's likeness to a
landmark is that of its best word, the likenesses become a plain vector, and a
linear machine separates these vectors.

Labels exist for documents, not sentences.  Every sentence of a clean document
is a clean example; of a toxic one, each sentence with a word like a landmark is
a toxic example.  A document scores by its worst sentence, by all that is toxic
in it and by how dense that is: some insults look like words that long texts
have by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = 3  # letters of a shared subsequence
DECAY = 0.6  # what a letter in between leaves of the likeness
LEAST = 0.1  # likeness below which two words count as unlike
LONGEST = 24  # longer words are compared in overlapping parts
SHORTEST = 2  # letters of the shortest insult
START = "^^"  # stands before a word's first letter: insults are inflected at their end
SHARPNESS = 3  # power of the likeness: a power of a kernel is a kernel
RISE = 7  # how many times more frequent a landmark is in toxic documents, at least
SURPRISE = 20  # G statistic that chance reaches once in 100,000 stems
MAX_CACHED = 1_000_000
HELD_OUT = 2


def held_out() -> F.Column:
    """Documents whose labels are never learned from, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT, F.lit(False))


def letters(words: list[str]) -> np.ndarray:
    """Words as rows of letter codes, padded with 0."""
    width = max(map(len, words), default=1)
    return np.array(words, f"U{width}").view(np.int32).reshape(len(words), width)


def letter_bits(codes: np.ndarray) -> np.ndarray:
    """The letters of each row as bits; a few letters share one."""
    # Padding sets the first bit in most rows, so all rows have it.
    return np.bitwise_or.reduce(np.uint64(1) << (codes & 63).astype(np.uint64), axis=1) | np.uint64(1)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Weight of the common subsequences of ``LETTERS`` letters, row by row.

    A subsequence counts ``DECAY`` for each letter it spans in either word.
    """
    n, m = a.shape[1], b.shape[1]
    before = np.ones((n + 1, m + 1, len(a)), np.float32)
    total = np.zeros(len(a), np.float32)
    for size in range(1, LETTERS + 1):
        now = np.zeros_like(before)
        for i in range(1, n + 1):
            run = np.zeros(len(a), np.float32)
            for j in range(1, m + 1):
                same = (a[:, i - 1] == b[:, j - 1]) & (a[:, i - 1] > 0)
                hit = DECAY**2 * before[i - 1, j - 1] * same
                if size == LETTERS:
                    total += hit
                run = DECAY * run + hit
                now[i, j] = DECAY * now[i - 1, j] + run
        before = now
    return total


class Likeness(dict):
    """Likenesses of words to the landmarks, kept for words seen before.

    Maps a raw word to {landmark: likeness}, empty for almost all words.
    """

    def __init__(self, landmarks: list[str]):
        super().__init__()
        self.codes = letters([START + x for x in landmarks]) if landmarks else np.zeros((0, 1), np.int32)
        self.own = subsequence_kernel(self.codes, self.codes)
        self.bits = letter_bits(self.codes[:, len(START) :])
        self.missing = np.array([len(set(x)) // 6 for x in landmarks], int)

    @staticmethod
    def parts(raw: bytes) -> list[str]:
        """The letters of a word after its start sign, in overlapping parts if there are many."""
        word = re.sub(r"[\W\d_]+", "", raw.decode("utf-8", "replace").lower())
        if len(word) < SHORTEST:
            return []
        word = START + word
        if len(word) <= LONGEST:
            return [word]
        return [word[k : k + LONGEST] for k in range(0, len(word) - LONGEST // 2, LONGEST // 2)]

    def learn(self, words: set[bytes]) -> None:
        """Compare words not seen before, all in one go."""
        if not len(self.codes):
            self.update((raw, {}) for raw in words)
            return
        parts, owners = [], []
        for raw in words - self.keys():
            self[raw] = {}
            for part in self.parts(raw):
                parts.append(part)
                owners.append(raw)
        if not parts:
            return
        # Only words that have the landmark's letters, in whatever order.
        lacks = self.bits[None, :] & ~letter_bits(letters(parts))[:, None]
        which_part, which_mark = np.nonzero(np.bitwise_count(lacks) <= self.missing)
        for at in range(0, len(which_part), 4096):
            some, which = which_part[at : at + 4096], which_mark[at : at + 4096]
            codes = letters([parts[k] for k in some])
            both = subsequence_kernel(codes, self.codes[which])
            likeness = np.minimum(both / np.maximum(self.own[which], 1e-9), 1) ** SHARPNESS
            for k in np.flatnonzero(likeness >= LEAST):
                found, mark = self[owners[some[k]]], int(which[k])
                found[mark] = max(found.get(mark, 0.0), float(likeness[k]))


def spelled_out(words: list[bytes]) -> list[bytes]:
    """Words whose letters stand apart, as in ``w o r d``, put together."""
    joined = []
    for single, run in groupby(words, key=lambda w: len(w) == 1):
        if single and len(run := list(run)) > LETTERS:
            joined.append(b"".join(run))
    return joined


def sentence_vectors(raw: bytes, likeness: Likeness, n: int) -> np.ndarray:
    """Likenesses of a text's sentences to ``n`` landmarks; one zero row if none is like any."""
    words = raw.split()
    apart = spelled_out(words) if b" " in raw else []
    if apart:
        likeness.learn(set(apart))
    rows, now = [], {}
    if any(map(likeness.__getitem__, words)):
        for word in words:
            for k, value in likeness[word].items():
                now[k] = max(now.get(k, 0.0), value)
            if word.endswith((b".", b"!", b"?")) and now:
                rows.append(now)
                now = {}
    rows += [x for x in (now, *(likeness[w] for w in apart)) if x]
    table = np.zeros((max(len(rows), 1), n))
    for k, row in enumerate(rows):
        table[k, list(row)] = list(row.values())
    return table


def _batches(texts: pd.Series, likeness: Likeness) -> Iterator[bytes]:
    """Texts in turn, their words compared a block of texts at a time."""
    for at in range(0, len(texts), 500):
        block = [t or b"" for t in texts.iloc[at : at + 500]]
        # Only here: the words of a block are looked up until its last text is done.
        if len(likeness) > MAX_CACHED:
            likeness.clear()
        likeness.learn({w for t in block for w in t.split()})
        yield from block


def document_traits(sentences: np.ndarray, weights: np.ndarray, n_words: int) -> list[float]:
    """What a document is scored by: its worst sentence, all of them, and these per 100 words."""
    toxic = np.maximum(sentences @ weights, 0)
    total = toxic.sum()
    return [toxic.max(initial=0.0), np.log1p(total), np.log1p(100 * total / (n_words + 50))]


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray  # on likenesses: the map of Nyström's method is multiplied in
    trait_weights: np.ndarray
    offset: float

    def score(self, raw: bytes, likeness: Likeness) -> float:
        traits = document_traits(
            sentence_vectors(raw, likeness, len(self.landmarks)), self.weights, len(raw.split())
        )
        return float(_probability(traits @ self.trait_weights + self.offset))


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _svm(x: np.ndarray, y: np.ndarray, cost: float = 100.0, steps: int = 50) -> np.ndarray:
    """Linear machine with a squared hinge loss, by Newton's method; both classes weigh the same."""
    x = np.c_[x, np.ones(len(x))]
    share = 2 * cost * np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    keep_small = np.diag(np.r_[np.ones(x.shape[1] - 1), 1e-6])
    w, inside = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(steps):
        near = x[inside] * share[inside, None]
        w = np.linalg.solve(keep_small + near.T @ x[inside], near.T @ y[inside])
        before, inside = inside, y * (x @ w) < 1
        if (before == inside).all():
            break
    return w[:-1]


def _logistic(x: np.ndarray, toxic: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights and offset that turn traits into probabilities."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.c_[(x - mean) / spread, np.ones(len(x))]
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = _probability(z @ w)
        bend = (z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(len(w))
        w += np.linalg.solve(bend, z.T @ (toxic - p) - 0.1 * w)
    return w[:-1] / spread, float(w[-1] - (w[:-1] / spread) @ mean)


def choose_landmarks(found: pd.DataFrame, n_bad: int, n_good: int) -> list[str]:
    """Stems that together cover the toxic documents, the most useful first.

    ``found`` has a row per stem and toxic document: word, doc_id, good (clean
    documents with the stem).  A document that has k landmarks already counts
    0.5 ** k; clean documents count against a stem.  Ends when no stem adds as
    much as three documents, or one in 200 of many.
    """
    if found.empty:
        return []
    found = found.sort_values(["word", "doc_id"])
    which, words = pd.factorize(found["word"])
    docs, _ = pd.factorize(found["doc_id"])
    against = 2 * found.groupby("word", sort=True)["good"].first().to_numpy() * n_bad / n_good
    open_, value = np.ones(len(words), bool), np.ones(docs.max() + 1)
    landmarks: list[str] = []
    while open_.any():
        gain = np.where(open_, np.bincount(which, value[docs]) - against, -np.inf).round(6)
        # Of equal ones the longest, which says most.
        best = max(np.flatnonzero(gain == gain.max()), key=lambda k: (len(words[k]), words[k]))
        if gain[best] < max(3, n_bad / 200):
            break
        landmarks.append(words[best])
        value[docs[which == best]] /= 2
        open_ &= [not (w.startswith(words[best]) or words[best].startswith(w)) for w in words]
    return landmarks


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labels: int = 5_000
) -> ToxicityModel:
    """Learn from documents that ``labels`` (doc_id, toxic) marks.

    At most ``max_labels`` documents of each class are read, chosen by a hash of
    their id, and none that is held out.  Without both classes every text gets
    the same low score.
    """
    marked = (
        labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
    )
    chosen = marked.where("toxic = 1").limit(max_labels).union(marked.where("toxic = 0").limit(max_labels))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    plain = F.lower(F.regexp_replace("text", r"[^\p{L}\s]+", ""))
    # Whole words, and their first letters as stems.
    prefixes = F.transform(F.sequence(F.lit(LETTERS), F.lit(7)), lambda k: F.substring("word", 1, k))
    stems = (
        texts.select("doc_id", "toxic", F.explode(F.array_distinct(F.split(plain, r"\s+"))).alias("word"))
        .where(F.length("word").between(SHORTEST, LONGEST))
        .select("doc_id", "toxic", F.explode(F.array_append(prefixes, F.col("word"))).alias("word"))
        .distinct()
    )
    sizes = chosen.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    n_bad, n_good = sizes[0] or 0, sizes[1] - (sizes[0] or 0)
    nothing = ToxicityModel([], np.zeros(0), np.zeros(3), -3.0)
    if not n_bad or not n_good:
        return nothing
    # Much more frequent in toxic documents, and too often so for chance (a G-test).
    bad, good = F.col("bad"), F.col("good")
    expected = (bad + good) / (n_bad + n_good)
    in_good = F.when(good > 0, good * F.log(good / (n_good * expected))).otherwise(0)
    surprise = 2 * (bad * F.log(bad / (n_bad * expected)) + in_good)
    telling = (
        stems.groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where(bad >= 3)
        .where(((bad + 0.5) / n_bad > RISE * (good + 0.5) / n_good) & (surprise > SURPRISE))
    )
    found = stems.where("toxic = 1").join(telling, "word").select("word", "doc_id", "good").toPandas()
    landmarks = choose_landmarks(found, n_bad, n_good)
    if not landmarks:
        return nothing
    n = len(landmarks)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        likeness = Likeness(landmarks)
        for batch in batches:
            rows = [
                (sentence_vectors(t, likeness, n).ravel().tolist(), len(t.split()))
                for t in _batches(batch["text"], likeness)
            ]
            v, n_words = zip(*rows) if rows else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "v": v, "n_words": n_words})

    rows = (
        texts.select("doc_id", "toxic", F.col("text").cast("binary"))
        .mapInPandas(vectors, "doc_id long, toxic int, v array<double>, n_words long")
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    toxic = (rows["toxic"] == 1).to_numpy()
    sentences = [np.reshape(v, (-1, n)) for v in rows["v"]]
    marks = Likeness(landmarks)
    marks.learn({x.encode() for x in landmarks})
    among = np.array([[marks[x.encode()].get(k, 0.0) for k in range(n)] for x in landmarks])
    values, vectors_ = np.linalg.eigh((among + among.T) / 2)
    nystroem = vectors_ / np.sqrt(np.maximum(values, 0.05)) @ vectors_.T
    clean = np.concatenate([s for s, bad in zip(sentences, toxic) if not bad]) @ nystroem
    suspect = np.concatenate([s[s.any(axis=1)] for s, bad in zip(sentences, toxic) if bad]) @ nystroem
    w = _svm(np.concatenate([suspect, clean]), np.r_[np.ones(len(suspect)), -np.ones(len(clean))])
    weights = nystroem @ w
    traits = np.array([document_traits(s, weights, k) for s, k in zip(sentences, rows["n_words"])])
    return ToxicityModel(landmarks, weights, *_logistic(traits, toxic))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, read from the whole text alone.

    An empty or NULL text scores as one without any insult.
    """

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        likeness = Likeness(model.landmarks)
        for batch in batches:
            yield pd.Series([model.score(t, likeness) for t in _batches(batch, likeness)], dtype=float)

    return docs.withColumn(
        "toxicity", F.pandas_udf(scores, "double").asNondeterministic()(F.col("text").cast("binary"))
    )
