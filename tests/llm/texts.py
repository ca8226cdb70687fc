"""Small document tables for the corpus tests.  All content is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in ("ba", "ko", "ri", "sul", "te", "vam") for b in ("da", "lin", "mo", "pest", "ra", "tu")]


def prose(seed, n_words, line=12):
    rng = random.Random(seed)
    words = [rng.choice(VOCABULARY) + rng.choice(("", "s", "en", "ly")) for _ in range(n_words)]
    return "\n".join(" ".join(words[k : k + line]) for k in range(0, n_words, line))


def table(spark, texts, sources=("a", "b", None)):
    """A documents table: (id, text) pairs, or texts that get ids from 1."""
    rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts, 1)]
    return spark.createDataFrame(
        [(i, t, "en", sources[k % len(sources)], len(t or "")) for k, (i, t) in enumerate(rows)], SCHEMA
    )


ODD = [
    None,
    "",
    " \t\n ",
    "one",
    "one two three four",
    "a" * 30_000,
    "7" * 20_000,
    "1 " * 20_000,
    "x." * 10_000 + "y@" + "z." * 10_000 + "com",
    "Ünïcödé ßtraße 漢字 \U0001f600 " * 40,
    prose(1, 200),
    prose(1, 200),
    prose(2, 30_000),
]
