"""Phrases whose words stand together more often than chance would have it.

The texts form a weighted de Bruijn graph.  Its nodes are runs of
``MAX_WORDS - 1`` words, its edges the runs of ``MAX_WORDS`` words that lead from
one node to the next, weighted by how often they occur.  What leaves a node is
what entered it, less the pieces of text that end there, so a shorter phrase
occurs as often as

    the edges that begin with it, plus the ends of pieces that begin with it,

and only edges and piece ends are counted in the texts.  Where a phrase always
continues into the same longer one, the path does not branch: it is compacted,
and only the longer phrase is reported.

A phrase is at most as frequent as its rarest pair of words.  Words and pairs
are counted by hash first.  Rare words are then left out and rare pairs end a path,
which spares most edges and changes no count that is asked for.  The frequent hashes
are kept as a bitmap of fixed size; what it lets through without being frequent costs
time and nothing else.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import WordHashes, stored, window_hashes

MAX_WORDS = 5
MIN_COUNT = 100
ABSORBED_PERCENT = 100
TOP = 2000
NO_LANGUAGE = "und"

BITMAP_BITS = 26  # 8 MB
PHRASES_PER_TASK = 400_000  # different ones that a task counts before it emits them
HASHES_PER_TASK = 1 << 21  # hashes that a task holds before it sums them up
CHUNK = 1 << 20  # bytes of a text that are split into words at once
TOP_GROUPS = 16

# A-Z to lower case, tabs to spaces, the ends of pieces to line feeds.
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r",
    b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9,
)
_END = b"."  # stands for the end of a piece among words
_WORD_HASHES = WordHashes(1 << 18)

# Phrases to count, or how often each occurs, from a part of a text in the language
# with the given key.
Phrases = Callable[[bytes, int], Iterator[Iterable[bytes]]]


def _chunks(text: bytes) -> Iterator[bytes]:
    """A text in plain form, cut at ends of pieces."""
    text, start = text.translate(_PLAIN), 0
    while start < len(text):
        end = text.find(b"\n", start + CHUNK)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _words(chunk: bytes) -> list[bytes]:
    """The words of a chunk, with ``_END`` after each piece."""
    return [*chunk.replace(b"\n", b" " + _END + b" ").split(), _END]


def _hashed(words: list[bytes], key: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes for each word but the last: its own, and that of it and the next word.

    Also tells which words are none but ends of pieces.
    """
    hashes = _WORD_HASHES.of(words)
    both = np.stack([hashes[:-1], window_hashes(hashes, 2)], axis=1) ^ np.uint64(key)
    return (both >> np.uint64(32)).astype(np.uint32), hashes == hashes[-1]


def words_and_pairs(chunk: bytes, key: int) -> np.ndarray:
    """For each word of a chunk its hash, and that of it and what follows it."""
    hashes, ends = _hashed(_words(chunk), key)
    return hashes[~ends[:-1]]


def path_runs(bitmap: np.ndarray, width: int) -> Phrases:
    """The runs of ``width`` words along paths of frequent pairs, and the frequent words.

    The last words of a path start runs that are shorter.  The empty phrase occurs
    once a word.
    """

    def runs(chunk: bytes, key: int) -> Iterator[Iterable[bytes]]:
        words = _words(chunk)
        hashes, ends = _hashed(words, key)
        slots = hashes % (1 << BITMAP_BITS)
        frequent = (bitmap[slots >> 3] >> (slots & 7) & 1).astype(bool)
        frequent[ends[:-1]] = False
        yield {b"": len(words) - int(ends.sum())}
        yield compress(words, frequent[:, 0].tolist())
        pairs = np.flatnonzero(frequent[:, 1] & ~ends[1:])
        if not len(pairs):
            return
        apart = np.diff(pairs) > 1
        starts, lasts = pairs[np.r_[True, apart]].tolist(), pairs[np.r_[apart, True]].tolist()
        yield [
            b" ".join(words[k : min(k + width, last + 2)])
            for start, last in zip(starts, lasts)
            for k in range(start, last + 1)
        ]

    return runs


def _texts(docs: DataFrame) -> DataFrame:
    """Language and text of all documents, as bytes."""
    return docs.select(
        F.coalesce("lang", F.lit(NO_LANGUAGE)).cast("binary"), F.coalesce("text", F.lit("")).cast("binary")
    )


def _language_key(lang: bytes) -> int:
    return xxhash.xxh3_64_intdigest(lang)


def frequent_hashes(docs: DataFrame, min_count: int) -> DataFrame:
    """The hashes that words and pairs of a language have ``min_count`` times or more."""

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int32)), pa.array(n)], ["hash", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lang, text in zip(*batch.columns):
                key = _language_key(lang.as_py())
                for chunk in _chunks(text.as_py()):
                    held.append(words_and_pairs(chunk, key).ravel())
                    size += len(held[-1])
                    if size >= HASHES_PER_TASK:
                        yield summed(held)
                        held, size = [], 0
        if held:
            yield summed(held)

    counted = _texts(docs).mapInArrow(count, "hash int, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count).select("hash")


def count_phrases(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """How often ``phrases`` finds each phrase: lang, phrase, n.

    Counts are combined within tasks only; a phrase can have several rows.  What
    ``phrases`` yields first, second and so on is counted apart, so the many runs of
    a text don't cause its few words to be emitted again and again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[bytes, int], Counter] = defaultdict(Counter)

        def emitted(kind: tuple[bytes, int]) -> pa.RecordBatch:
            found = counts.pop(kind)
            columns = [[kind[0]] * len(found), list(found), list(found.values())]
            kinds = (pa.binary(), pa.binary(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

        for batch in batches:
            for lang, text in zip(*batch.columns):
                lang = lang.as_py()
                key = _language_key(lang)
                for chunk in _chunks(text.as_py()):
                    for place, some in enumerate(phrases(chunk, key)):
                        counts[lang, place].update(some)
                        if len(counts[lang, place]) >= PHRASES_PER_TASK // 4:
                            yield emitted((lang, place))
            while sum(map(len, counts.values())) >= PHRASES_PER_TASK:
                yield emitted(max(counts, key=lambda kind: len(counts[kind])))
        yield from map(emitted, list(counts))

    names = ["lang", "phrase", "n"]
    return _texts(docs).mapInArrow(count, "lang binary, phrase binary, n long").select(
        F.col("lang").cast("string"), F.col("phrase").cast("string"), "n"
    )


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """One bit for each hash in ``hashes``."""
    slot = F.col("hash").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    parts = (
        hashes.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 15).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot") % (1 << 15)).alias("bits"))
    )
    bitmap = np.zeros((1 << BITMAP_BITS - 15, 1 << 12), np.uint8)
    for part, bits in parts.collect():  # at most 2 ** (BITMAP_BITS - 15) rows of 4 KB
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _part(phrase: Column, n: Column) -> Column:
    """The first ``n`` words of a phrase, or its last ``-n``."""
    return F.call_function("substring_index", phrase, F.lit(" "), n)


def flows(runs: DataFrame) -> DataFrame:
    """lang, phrase and n of all phrases.

    Single words and the empty phrase are summed as they are.  Each run flows into the phrase that it begins with, one word shorter, together
    with all others that begin so.  Runs are summed first, so a step has a row for
    each different phrase of the step before, however often that occurs.
    """
    n_words = F.size(F.split("phrase", " "))
    summed = lambda phrases: phrases.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counted = stored(summed(runs).withColumn("words", n_words), "runs")
    of = lambda words: counted.where(F.col("words") == words).select("lang", "phrase", "n")
    phrases = found = of(MAX_WORDS)
    for words in range(MAX_WORDS - 1, 1, -1):
        shorter = phrases.select("lang", _part(F.col("phrase"), F.lit(words)).alias("phrase"), "n")
        phrases = summed(shorter.union(of(words)))
        found = found.union(phrases)
    return found.union(of(1))


def compacted(phrases: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """``phrases`` without those that one longer phrase takes ``percent`` of.

    If any longer phrase does, one that is longer by one word does too, so each
    phrase is compared with the ones it becomes without its first or last word.
    """
    shorter = F.array(
        _part(F.col("phrase"), F.col("words") - 1), _part(F.col("phrase"), 1 - F.col("words"))
    )
    longer = (
        phrases.where("words > 2")
        .select("lang", F.explode(shorter).alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("_longer"))
    )
    return (
        phrases.join(longer, ["lang", "phrase"], "left")
        .where(F.col("_longer").isNull() | (F.col("_longer") * 100 < F.col("n") * percent))
        .drop("_longer")
    )


def scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with a, l, r, n and score of their weakest cut.

    The score compares a phrase's count with what its two parts would give by
    chance: ``1000 * a * n / (l * r)``, rounded down, in exact arithmetic.  Of
    equal cuts the one after fewer words counts.
    """
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    parts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), cut).select(
        "lang", "phrase", "a", "cut",
        _part(F.col("phrase"), F.col("cut")).alias("left"),
        _part(F.col("phrase"), F.col("cut") - F.col("words")).alias("right"),
    )
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    exact = lambda column: F.col(column).cast("decimal(18,0)")
    weakest = F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    return (
        parts.join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .join(F.broadcast(totals), "lang")
        .withColumn("over", (exact("a") * 1000).cast("decimal(19,0)") * exact("n"))
        .withColumn("under", exact("l") * exact("r"))
        .withColumn("score", F.expr("over div under"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(weakest)
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def top_phrases(phrases: DataFrame, top: int = TOP) -> DataFrame:
    """The best ``top`` phrases of each language with their rank, from 1.

    Every language is ranked in several groups first, so that one language may
    have most phrases.
    """
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(TOP_GROUPS))
    return (
        phrases.withColumn("_group", group)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_group").orderBy(*best)))
        .where(F.col("rank") <= top)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )


def find_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, percent: int = ABSORBED_PERCENT, top: int = TOP
) -> DataFrame:
    """The phrases of two to five words that hold together best, by language.

    ``docs`` has text and lang.  A NULL text is empty, a NULL language counts as
    ``und``, and repeated rows count as often as they occur.  Returns lang, rank,
    phrase, its count a, the counts l and r of the parts it falls into most
    easily, the language's number of words n, and score.
    """
    runs = path_runs(bitmap_of(frequent_hashes(docs, min_count)), MAX_WORDS)
    counts = stored(
        flows(count_phrases(docs, runs))
        .where((F.col("n") >= min_count) | (F.col("phrase") == ""))
        .withColumn("words", F.size(F.split("phrase", " "))),
        "phrases",
    )
    kept = compacted(counts.where("words > 1"), percent)
    totals = counts.where("phrase = ''").select("lang", "n")
    return top_phrases(scored(kept, counts, totals), top)
