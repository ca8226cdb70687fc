"""Secrets in texts: known forms, and tokens that look drawn at random.

Known forms are assignments (``token = "..."``), access keys and long hex
strings.  Other secrets have no form but randomness.  Each long token is put
in the narrowest encoding that holds its characters (hex, base32, base64, ...)
and tested there: a chi-squared test for a uniform alphabet, a runs test around
the alphabet's middle, and a test of serial correlation.

Short tokens pass such tests too easily.  How easily is measured on decoys:
for every token, pieces of equal length made from the ordinary words of the
same text.  Decoys and tokens are counted over the whole corpus by encoding
and length, and a group's tokens are reported only from the p-value on at which
the expected share of false discoveries is small enough.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_TOKEN = 20
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ASSIGN_HINT = re.compile(rb"passw|secret|token|api_?key", re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Narrowest first; plain numbers are no secrets and are left out.
ENCODINGS = {
    "hex": DIGITS + "abcdef",
    "HEX": DIGITS + "ABCDEF",
    "lower": LOWER,
    "upper": UPPER,
    "base32": UPPER + "234567",
    "base36": DIGITS + LOWER,
    "BASE36": DIGITS + UPPER,
    "letters": UPPER + LOWER,
    "base62": DIGITS + UPPER + LOWER,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "-_",
}
_INDEX = {name: {ord(c): k for k, c in enumerate(chars)} for name, chars in ENCODINGS.items()}
_IN_TOKEN = np.zeros(256, bool)
_IN_TOKEN[[ord(c) for c in UPPER + LOWER + DIGITS + "+/-_"]] = True
# A secret may stand in a path or after a name, so the parts of a run count too.
_PARTS = [re.compile(rb"[^%b]{%d,}" % (c, MIN_TOKEN)) for c in (rb"+/", rb"_\-", rb"+/_\-")]
_PADDING = re.compile(rb"={1,2}(?![A-Za-z0-9+/_=-])")
LENGTH_BANDS = (20, 24, 32, 48, 96)
P_STEPS = 50  # p-values are counted in steps of 1 / P_STEPS
MIN_P = 2  # steps below which a token is not random, whatever the decoys say
SPANS = "array<struct<kind:string,start:int,end:int>>"


def _upper_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def encoding_of(token: bytes) -> str | None:
    """The narrowest encoding that holds all characters of the token."""
    used = set(token)
    return next((name for name, index in _INDEX.items() if used <= index.keys()), None)


def randomness(token: bytes, encoding: str) -> float:
    """p-value of the battery: small when the token is not drawn at random.

    The smallest of three p-values, corrected for being the smallest.
    """
    index = _INDEX[encoding]
    size, n = len(index), len(token)
    at = np.array([index[c] for c in token], float)
    # Wilson-Hilferty turns chi-squared into a normal value.
    chi = (np.bincount(at.astype(int)) ** 2).sum() * size / n - n
    free = size - 1
    uniform = _upper_tail(((max(chi, 0) / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free)))
    high = at >= size / 2
    ups, downs = high.sum(), n - high.sum()
    runs = 1 + (high[1:] != high[:-1]).sum()
    mean = 1 + 2 * ups * downs / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    by_runs = 2 * _upper_tail(abs(runs - mean) / math.sqrt(spread)) if spread > 0 else 0.0
    centred = at - at.mean()
    power = (centred**2).sum()
    lag = (centred[1:] * centred[:-1]).sum() / power if power else 1.0
    serial = 2 * _upper_tail(abs(lag + 1 / n) * math.sqrt(n))
    return 1 - (1 - min(uniform, by_runs, serial)) ** 3


def long_tokens(raw: bytes) -> list[tuple[int, int]]:
    """Byte ranges of token characters in a row, MIN_TOKEN or more, longest first.

    Besides each run there are its parts between separators.  Equals signs
    belong to a token only as padding at its end.
    """
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = _IN_TOKEN[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    long = edges[1::2] - edges[::2] >= MIN_TOKEN
    found = set()
    for start, end in zip(edges[::2][long].tolist(), edges[1::2][long].tolist()):
        run, padding = raw[start:end], _PADDING.match(raw, end)
        parts = {(0, len(run)), *(m.span() for part in _PARTS for m in part.finditer(run))}
        found |= {(start + a, padding.end() if padding and b == len(run) else start + b) for a, b in parts}
    return sorted(found, key=lambda x: (x[0] - x[1], x))


def _group(token: bytes) -> tuple[str, int, int] | None:
    """(encoding, length band, p-value step) of a token that can be tested."""
    token = token.rstrip(b"=")
    encoding = encoding_of(token)
    if len(token) < MIN_TOKEN or encoding is None or token.isdigit():
        return None
    band = max(b for b in LENGTH_BANDS if b <= len(token))
    return encoding, band, int(randomness(token, encoding) * P_STEPS)


def _decoys(raw: bytes, at: int, length: int) -> list[bytes]:
    """Pieces of ordinary text as long as a token: words glued, and hyphenated."""
    around = raw[max(0, at - 6 * length) : at + 7 * length]
    words = re.findall(rb"(?<![^\s])[A-Za-z]{1,15}(?![^\s.,;:!?])", around)
    pieces = []
    for joint in (b"", b"-", b"_"):
        text = joint.join(words)
        pieces += [text[k : k + length] for k in range(0, len(text) - length + 1, length)][:8]
    return pieces


def randomness_counts(docs: DataFrame) -> DataFrame:
    """Tokens and decoys of all texts by encoding, band and p-value step."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: dict[tuple, list[float]] = {}
            for raw in filter(None, batch["text"]):
                for start, end in long_tokens(raw):
                    if group := _group(raw[start:end]):
                        counts.setdefault(group, [0, 0])[0] += 1
                        decoys = _decoys(raw, start, end - start)
                        for decoy in decoys:
                            if other := _group(decoy):
                                counts.setdefault(other, [0, 0])[1] += 1 / len(decoys)
            yield pd.DataFrame(
                [(*k, *map(float, v)) for k, v in counts.items()],
                columns=["encoding", "band", "step", "tokens", "decoys"],
            )

    schema = "encoding string, band int, step int, tokens double, decoys double"
    return (
        docs.select(F.col("text").cast("binary").alias("text"))
        .mapInPandas(count, schema)
        .groupBy("encoding", "band", "step")
        .agg(F.sum("tokens").alias("tokens"), F.sum("decoys").alias("decoys"))
    )


def discovery_limits(counts: pd.DataFrame, max_false: float) -> dict[tuple[str, int], int]:
    """Smallest p-value step to report, by (encoding, band).

    From that step on, decoys per token, the expected share of false
    discoveries, are at most ``max_false``.
    """
    limits = {}
    for group, part in counts.groupby(["encoding", "band"]):
        part = part[part["step"] >= MIN_P].sort_values("step", ascending=False)
        false = part["decoys"].cumsum() / part["tokens"].cumsum().clip(lower=1e-9)
        good = part["step"][(false <= max_false) & (part["tokens"].cumsum() > 0)]
        if len(good):
            limits[group] = int(good.min())
    return limits


def text_secrets(text: str, raw: bytes, limits: dict[tuple[str, int], int]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets of one text, in code points, by start."""
    spans = []
    if ASSIGN_HINT.search(raw):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    tokens = long_tokens(raw)
    if tokens:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
        spans += [("hex", *m.span()) for m in HEX.finditer(text)]
        taken = bytearray(len(text))
        for _, start, end in spans:
            taken[start:end] = b"\1" * (end - start)
        chars = None  # code points up to each byte, where they are not the same
        if len(text) != len(raw):
            chars = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80, dtype=np.int32)
        for start, end in tokens:
            group = _group(raw[start:end])
            if group and group[2] >= limits.get(group[:2], P_STEPS + 1):
                at = start if chars is None else int(chars[start]) - 1
                until = at + end - start
                if taken.find(1, at, until) < 0:
                    taken[at:until] = b"\1" * (end - start)
                    spans.append(("random", at, until))
    order = (*BASE_KINDS, "random")
    return sorted(spans, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(docs: DataFrame, max_false: float = 0.05) -> DataFrame:
    """``docs`` with ``secrets``: array of (kind, start, end) per text.

    Kinds: assign, access, hex, and random for tokens that only the tests
    tell.  Places count code points, the end is exclusive.  A NULL or empty
    text has an empty array.  ``max_false`` bounds the expected share of
    ordinary tokens among the random ones of each encoding and length.
    """
    limits = discovery_limits(randomness_counts(docs).toPandas(), max_false)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                [{"kind": k, "start": s, "end": e} for k, s, e in text_secrets(t, t.encode(), limits)]
                for t in texts.fillna("")
            ],
            dtype=object,
        )

    return docs.withColumn("secrets", spans.asNondeterministic()("text"))
