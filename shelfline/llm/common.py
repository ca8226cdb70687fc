"""Helpers shared by the corpus operators: words, stored intermediates, hashing."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import scratch_path

# White space is the ASCII set (space, tab to carriage return); a word is a
# maximal run of anything else.  ``bytes.split()`` splits on the same set.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage at a point where several later steps start, so neither
    they nor a lost executor repeat the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    name = f"_{name}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def n_words(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class WordHashes(dict):
    """Stable 64-bit hashes of words, remembered for words seen before.

    Holds at most ``limit`` words: natural text repeats few words often, so
    most look-ups hit, and memory stays bounded on any input.
    """

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64
)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per window of ``width`` consecutive word hashes."""
    n = len(words) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(width if n > 0 else 0):
        out ^= words[k : k + n]
        out *= _MULTIPLIERS[k % 3]
        out ^= out >> np.uint64(29)
    return out


def signed(values: np.ndarray | Iterable[int]) -> np.ndarray:
    """64-bit hashes as the signed integers Spark stores."""
    return np.asarray(values, np.uint64).view(np.int64)
