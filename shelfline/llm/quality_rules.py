"""Quality verdicts from a decision list learned on labelled documents.

A document's statistics come from its whole text.  The learner covers the
labelled bad documents one rule at a time: it grows a conjunction of
thresholds on two thirds of the rows, prunes it on the rest, keeps it if it is
precise enough there, and removes what it covers.  The rules end up as one
ordered Spark ``CASE WHEN``, so they can be read and applied without Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import WordHashes, window_hashes

STATS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "n_upper": "long",
    "n_lines": "long",
}
_NOT_SYMBOLS = bytes(set(range(256)) - set(b"#*$%&|<>"))
_NOT_UPPER = bytes(set(range(256)) - set(range(65, 91)))
_SPACES_AND_TAILS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5


def text_stats(raw: bytes, hashes: WordHashes) -> tuple[int, ...]:
    """The statistics named in ``STATS`` of one UTF-8 text."""
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    repeated = 0
    if len(words) > 3:
        _, which, times = np.unique(
            window_hashes(hashes.of(words), 3), return_inverse=True, return_counts=True
        )
        again = times[which] > 1
        inside = np.zeros(len(words), bool)
        for k in range(3):
            inside[k : k + len(again)] |= again
        repeated = int(inside.sum())
    return (
        len(words),
        # Without white space and UTF-8 continuation bytes, bytes are characters.
        len(raw.translate(None, _SPACES_AND_TAILS)),
        len(raw.translate(None, _NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(raw.translate(None, _NOT_UPPER)),
        len(lines),
    )


def _stats_of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in texts:
        yield pd.DataFrame([text_stats(x or b"", hashes) for x in batch], columns=list(STATS))


def with_stats(docs: DataFrame) -> DataFrame:
    """``docs`` with a column per statistic; columns of these names are replaced.

    A NULL or empty text has all statistics 0.
    """
    # Marked nondeterministic so that a later filter does not run it twice.
    schema = ", ".join(f"{k} {v}" for k, v in STATS.items())
    stats = F.pandas_udf(_stats_of, schema).asNondeterministic()(F.col("text").cast("binary"))
    return docs.drop(*STATS).withColumn("_stats", stats).select("*", "_stats.*").drop("_stats")


def features() -> dict[str, Column]:
    """What rules may test, as expressions over the statistics."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "n_words": F.col("n_words").cast("double"),
        "chars_per_word": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "upper_share": F.col("n_upper") / chars,
    }


def base_failed() -> Column:
    """Too short, or more than half of its words stand in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 100 * MAX_REPEAT_SHARE * F.col("n_words")
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(table) for c in rule), np.ones(len(table), bool))


def _grow(table: pd.DataFrame, bad: np.ndarray, cuts: int) -> Rule:
    """Add the condition with the best information gain until no good row is left."""
    rule: list[Condition] = []
    inside = np.ones(len(table), bool)
    while (inside & ~bad).any() and (inside & bad).any() and len(rule) < 4:
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        best, best_gain = None, 1e-9
        for name in table.columns:
            values = table[name].to_numpy()[inside]
            for cut in np.unique(np.quantile(values, np.linspace(0, 1, cuts), method="nearest")):
                for above in (True, False):
                    holds = (values > cut) if above else (values <= cut)
                    p = (holds & bad[inside]).sum()
                    if p and (not holds.all()):
                        gain = p * (np.log2(p / holds.sum()) - np.log2(p0 / (p0 + n0)))
                        if gain > best_gain:
                            best, best_gain = Condition(name, above, float(cut)), gain
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(table)
    return tuple(rule)


def _prune(rule: Rule, table: pd.DataFrame, bad: np.ndarray) -> Rule:
    """The shortest prefix of the rule that is best on rows it was not grown on."""

    def worth(r: Rule) -> float:
        inside = _covered(r, table)
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth)


def learn_rules(
    table: pd.DataFrame,
    bad: np.ndarray,
    min_precision: float = 0.97,
    min_covered: int = 5,
    max_rules: int = 12,
    cuts: int = 48,
) -> list[Rule]:
    """Ordered rules that tell bad rows of ``table`` (one column per feature).

    Rows are split by position, so the same table gives the same rules.
    """
    rules: list[Rule] = []
    grow = np.arange(len(table)) % 3 != 2
    left = np.ones(len(table), bool)
    while len(rules) < max_rules:
        g, h = grow & left, ~grow & left
        if (bad & g).sum() < min_covered or (bad & h).sum() < 1:
            break
        rule = _grow(table[g], bad[g], cuts)
        if not rule:
            break
        rule = _prune(rule, table[h], bad[h])
        inside = _covered(rule, table) & left
        unseen = inside & h
        precise = (bad & inside).sum() >= min_precision * inside.sum()
        if not precise or (bad & unseen).sum() < min_precision * unseen.sum() or inside.sum() < min_covered:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, **options) -> list[Rule]:
    """Learn the rules from documents that ``labels`` (doc_id, quality) rates.

    At most ``max_labels`` rated documents are used, chosen by a hash of their
    id; only their statistics reach the driver.  Without bad and good examples
    there are no rules.
    """
    rated = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    rows = (
        with_stats(docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id"))
        .where(~base_failed())
        .select("doc_id", "_quality", *[c.alias(k) for k, c in features().items()])
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    return learn_rules(rows[list(features())], (rows["_quality"] == 0).to_numpy(), **options)


def first_rule(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 1; NULL if none does."""
    verdict = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        holds = reduce(lambda a, b: a & b, (c.column() for c in rule))
        verdict = F.when(holds, k).otherwise(verdict)
    return verdict


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with their statistics, base_failed, rule and kept.

    ``rule`` names the rule that rejects a document, such as
    ``symbols_per_word > 0.5``; it is NULL where none does.  Texts that fail the
    fixed minimum (``base_failed``) are rejected whatever the rules say.
    """
    names = F.array(*[F.lit(re.sub(r"\s+", " ", " and ".join(map(str, r)))) for r in rules])
    hit = first_rule(rules)
    return (
        with_stats(docs.drop("base_failed", "rule", "kept"))
        .withColumn("base_failed", base_failed())
        .withColumn("rule", F.get(names.cast("array<string>"), hit - 1))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )
