"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two unit boundaries into prefix, middle and suffix, and the
middle is moved to the end behind markers.  A unit is a word with the white
space before it; white space at the end of a text is a unit of its own.

Boundaries are found in fixed blocks of a text's bytes.  A Fenwick tree holds
how many units and code points end in each block, descending it in powers of
two finds the block of the k-th boundary, and only that block is searched.  A
text of any length is therefore scanned once, with scratch memory for a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.common import unused

BLOCK = 1 << 15  # bytes
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PERCENT_REARRANGED = 50
PERCENT_SUFFIX_FIRST = 80  # of the rearranged ones
CUTS = "struct<n:bigint,prefix_bytes:bigint,prefix_chars:bigint,middle_bytes:bigint,middle_chars:bigint>"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class BlockCounts:
    """Units and code points that end in each block of a text."""

    def __init__(self, raw: memoryview, block: int = BLOCK):
        self.raw, self.block = np.frombuffer(raw, np.uint8), block
        self.tree = [(0, 0)]  # node i covers the i & -i blocks up to block i
        self.n = self.n_chars = 0
        for start in range(0, len(self.raw), block):
            units = int(np.count_nonzero(self._unit_ends(start)))
            chars = int(np.count_nonzero(self._char_starts(start, start + block)))
            self.n, self.n_chars = self.n + units, self.n_chars + chars
            i = len(self.tree)
            child = i - 1
            while child > i - (i & -i):  # the nodes that this one covers
                units, chars = units + self.tree[child][0], chars + self.tree[child][1]
                child -= child & -child
            self.tree.append((units, chars))

    def _unit_ends(self, start: int) -> np.ndarray:
        """Whether a unit ends with each byte of the block at ``start``."""
        seen = _IS_SPACE[self.raw[start : start + self.block + 1]]
        if start + self.block >= len(self.raw):  # whatever is last ends a unit
            ends = ~seen
            ends[:-1] &= seen[1:]
            ends[-1] = True
            return ends
        return ~seen[:-1] & seen[1:]

    def _char_starts(self, start: int, end: int) -> np.ndarray:
        return (self.raw[start:end] & 0xC0) != 0x80

    def boundary(self, k: int) -> tuple[int, int]:
        """(bytes, code points) of the first ``k`` units."""
        if k == 0:
            return 0, 0
        at, chars, left = 0, 0, k
        step = 1 << (len(self.tree) - 1).bit_length()
        while step:
            if at + step < len(self.tree) and self.tree[at + step][0] < left:
                at += step
                left, chars = left - self.tree[at][0], chars + self.tree[at][1]
            step >>= 1
        start = at * self.block
        end = start + int(np.flatnonzero(self._unit_ends(start))[left - 1]) + 1
        return end, chars + int(np.count_nonzero(self._char_starts(start, end)))


def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Number of units, and where prefix and middle end, for two draws a text."""
    for texts, first, second in batches:
        rows = []
        for text, *draws in zip(texts, first.to_pylist(), second.to_pylist()):
            counts = BlockCounts(text.as_buffer() or b"")
            a, b = sorted(d % (counts.n + 1) for d in draws)
            (a_bytes, a_chars), (b_bytes, b_chars) = counts.boundary(a), counts.boundary(b)
            rows.append((counts.n, a_bytes, a_chars, b_bytes - a_bytes, b_chars - a_chars))
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        names = ["n", "prefix_bytes", "prefix_chars", "middle_bytes", "middle_chars"]
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names)


def _draw(digest: Column, nth: int) -> Column:
    """The ``nth`` (from 0) group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    percent: int = PERCENT_REARRANGED,
    percent_suffix_first: int = PERCENT_SUFFIX_FIRST,
) -> DataFrame:
    """``docs`` (doc_id, text) with n, form, prefix_chars, middle_chars and output.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``: the text as it is, without cuts.  Seed and doc_id alone
    decide the draws, so a rerun gives the same output.  Texts that are empty or
    NULL (counted as empty), or that contain a marker, stay plain.  A NULL id
    draws like an empty one.  Columns of the names added here are replaced,
    others pass through.
    """
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    find_cuts = F.arrow_udf(_cuts, CUTS)
    marked = [F.contains(F.col("text"), F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)]
    plain = (
        (F.length(raw) == 0) | marked[0] | marked[1] | marked[2]
        | (_draw(digest, 2) % 100 >= percent)
    )
    suffix_first = _draw(digest, 3) % 100 < percent_suffix_first
    cuts = unused(docs, "cuts")
    cut = lambda name: F.col(cuts)[name]
    chars = lambda name: F.when(F.col("form") != "plain", cut(name))
    part = lambda start, *length: F.substr(raw, start.cast("int"), *[x.cast("int") for x in length])
    prefix = part(F.lit(1), cut("prefix_bytes"))
    middle = part(cut("prefix_bytes") + 1, cut("middle_bytes"))
    suffix = part(cut("prefix_bytes") + cut("middle_bytes") + 1)
    marks = {m: F.lit(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE)}
    psm = F.concat(marks[PREFIX], prefix, marks[SUFFIX], suffix, marks[MIDDLE], middle)
    spm = F.concat(marks[SUFFIX], suffix, marks[PREFIX], prefix, marks[MIDDLE], middle)
    output = F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(raw)
    return (
        docs.withColumn(cuts, find_cuts(raw, _draw(digest, 0), _draw(digest, 1)))
        .withColumn("form", F.when(plain, "plain").when(suffix_first, "spm").otherwise("psm"))
        .withColumns(
            {
                "n": cut("n"),
                "prefix_chars": chars("prefix_chars"),
                "middle_chars": chars("middle_chars"),
                "output": output.cast("string"),
            }
        )
        .drop(cuts)
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    before, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    halves = lambda mark: (F.substring_index(before, mark, 1), F.substring_index(before, mark, -1))
    unmarked = lambda part: F.substr(part, F.lit(len(PREFIX) + 1))
    prefix, suffix = halves(SUFFIX)
    psm = F.concat(unmarked(prefix), middle, suffix)
    suffix, prefix = halves(PREFIX)
    spm = F.concat(prefix, middle, unmarked(suffix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
