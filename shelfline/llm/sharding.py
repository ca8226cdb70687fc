"""Deal documents into shards of equal size by a histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id, and
each shard gets one range of that order.  The range boundaries (splitters) are
found without sorting: every round counts, exactly and in parallel, the bytes
below evenly spaced candidate keys, keeps for each splitter the two candidates
around its target, and places the next candidates between them.  A round
divides the open ranges by ``2 ** BITS``; few rounds bring every splitter
within the tolerance.  Only then do documents move, once.

Copies of a text have one hash and share a shard, unless they alone are larger
than the tolerance: then a splitter may pass between them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import stored, unused

BITS = 12  # a round counts at most 2 ** BITS ranges for each splitter
KEY_BITS = 60  # of each of the two hashes
TOLERANCE = 0.001  # of a shard
ROWS_PER_BUCKET = 20_000

Splitter = tuple[int, int]  # the first key of a shard: (text hash, id hash)


def _hash(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def _keys() -> tuple[Column, Column]:
    """Place in the order; the second hash tells copies of a text apart."""
    return _hash("text"), _hash("doc_id", "text")


def n_bytes() -> Column:
    """UTF-8 bytes of a text and one for its end; a NULL text has none."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


@dataclass(frozen=True)
class Range:
    """``2 ** bits`` keys among which a splitter is looked for.

    Level 0 orders by text hash; level 1 orders the copies of ``text`` by id hash.
    """

    level: int = 0
    text: int = 0
    start: int = 0
    bits: int = KEY_BITS
    below: int = 0  # bytes before the range

    def key(self, at: int) -> Splitter:
        return (self.text, at) if self.level else (at, 0)


def count_cells(keyed: DataFrame, ranges: set[Range]) -> dict[Range, list[tuple[int, int, int]]]:
    """(first key, bytes, rows) of every cell that has rows, in order, by range.

    A range has at most ``2 ** BITS`` cells, so what reaches the driver depends
    on the number of shards and not on that of documents.
    """
    found = {r: [] for r in ranges}
    for level, bits in {(r.level, r.bits) for r in ranges}:
        wanted = {(r.text, r.start >> bits): r for r in ranges if (r.level, r.bits) == (level, bits)}
        text, key = (F.col("a"), F.col("b")) if level else (F.lit(0).cast("long"), F.col("a"))
        at = [F.struct(F.lit(t).cast("long"), F.lit(k).cast("long")) for t, k in wanted]
        step = max(bits - BITS, 0)
        cells = (
            keyed.where(F.struct(text, F.shiftright(key, bits)).isin(at))
            .groupBy(text.alias("text"), F.shiftright(key, step).alias("cell"))
            .agg(F.sum("size"), F.count(F.lit(1)))
        )
        for text_hash, cell, size, n in sorted(map(tuple, cells.collect())):
            start = cell << step
            found[wanted[text_hash, start >> bits]].append((start, size, n))
    return found


def refine(
    r: Range, cells: list[tuple[int, int, int]], target: float, tolerance: float
) -> Splitter | Range:
    """The splitter, if a boundary of the cells is close enough, or a narrower range."""
    step, below = max(r.bits - BITS, 0), r.below
    for start, size, n in cells:
        if below + size < target:
            below += size
            continue
        before, after = target - below, below + size - target
        if min(before, after) <= tolerance or n == 1 or (r.level and not step):
            return r.key(start if before <= after else start + (1 << step))
        if step:
            return replace(r, start=start, bits=step, below=below)
        return Range(level=1, text=start, below=below)
    return r.key(r.start + (1 << r.bits))


def find_splitters(docs: DataFrame, n_shards: int, tolerance: float = TOLERANCE) -> list[Splitter]:
    """First keys of shards 1 to ``n_shards - 1``.

    Each has its share of all bytes before it, to within ``tolerance`` of a
    shard or to the nearest document.
    """
    first, second = _keys()
    keyed = stored(docs.select(first.alias("a"), second.alias("b"), n_bytes().alias("size")), "shard-keys")
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    found: list[Splitter | Range] = [Range()] * (n_shards - 1)
    while open_ := {r for r in found if isinstance(r, Range)}:
        cells = count_cells(keyed, open_)
        found = [
            refine(r, cells[r], total * k / n_shards, tolerance * total / n_shards)
            if isinstance(r, Range) else r
            for k, r in enumerate(found, 1)
        ]
    return found


def shard_of(splitters: list[Splitter]) -> Column:
    """The shard (from 0) of a document: how many splitters are not after it."""
    first, second = _keys()
    passed = [
        ((first > F.lit(a)) | ((first == F.lit(a)) & (second >= F.lit(b)))).cast("int")
        for a, b in splitters
    ]
    return sum(passed, F.lit(0))


def deal_into_shards(docs: DataFrame, n_shards: int = 8, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` (doc_id, text) with size, shard and slot.

    Shards have nearly equal sizes, the sum of text bytes plus one for each
    document.  Slots number a shard's documents from 0 without gaps; buckets of
    a shard are numbered in parallel, so a shard may outgrow a task.  NULL and
    empty texts have size 1.  Rows that repeat both text and id stay in one
    shard.  Columns of the names added here are replaced, others pass through.
    """
    splitters = find_splitters(docs, n_shards, tolerance)
    bucket, before, nth = (unused(docs, x) for x in ("bucket", "before", "nth"))
    n_buckets = docs.count() // (n_shards * ROWS_PER_BUCKET) + 1
    placed = docs.withColumns({"size": n_bytes(), "shard": shard_of(splitters)}).withColumn(
        bucket, F.pmod(_keys()[1], F.lit(n_buckets)).cast("int")
    )
    counts = placed.groupBy("shard", bucket).agg(F.count(F.lit(1)).alias(nth))
    starts = counts.select(
        "shard", bucket, (F.sum(nth).over(Window.partitionBy("shard").orderBy(bucket)) - F.col(nth)).alias(before)
    )
    inside = Window.partitionBy("shard", bucket).orderBy("doc_id", "size")
    return (
        placed.withColumn(nth, F.row_number().over(inside) - 1)
        .join(starts, ["shard", bucket])
        .withColumn("slot", (F.col(before) + F.col(nth)).cast("long"))
        .drop(bucket, before, nth)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store dealt documents as Parquet, one folder ``shard=<n>`` each."""
    sharded.write.partitionBy("shard").parquet(path)
