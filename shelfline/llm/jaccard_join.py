"""Link documents whose sets of word shingles are similar, exactly.

Two sets link when their intersection is at least ``percent`` of their union.
The join looks at every set but compares few:

1. Equal sets are one set from the start; their documents share its answers.
2. Only shingles of two or more sets can be common.  A set with too few of
   them has no partner and is done.
3. The rest list their shingles rarest first.  Partners must share one of the
   first few, so sets are grouped by these and compared within groups.
4. In a group, sets are indexed by shingle in order of their size, so a probe
   skips the blocks of sets too small or too large for it.  Sets are visited
   such that similar ones follow each other, and a set's intersection counts
   are derived from those of the set before: only the lists of shingles in
   which the two differ are read.

A task returns the links that join its components, not all pairs.  Groups too
large for one task are cut into blocks, and every pair of blocks is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.buckets import Owned, bucketed, n_buckets, opened
from shelfline.llm.common import WordHashes, signed, stored, window_hashes
from shelfline.llm.components import components

WIDTH = 5
PERCENT = 75
SETS_PER_TASK = 1500


def shingle_set(raw: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles, A-Z lower-cased.

    A text with fewer words than ``width`` has its whole sequence as the only
    shingle; a text without words has none.
    """
    words = hashes.of((raw or b"").lower().split())
    if not len(words):
        return words
    return np.unique(window_hashes(words, min(width, len(words))))


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit fingerprint of a whole set."""
    mixed = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return int(signed([(int(mixed.sum(dtype=np.uint64)) * 0x9E3779B97F4A7C15 + len(shingles)) % 2**64])[0])


def by_rarity(shingles: np.ndarray, n_sets: np.ndarray) -> np.ndarray:
    """Shingles as numbers in order of how many sets have them, rarest first.

    The highest bits hold the number of sets on a logarithmic scale, the other
    56 the shingle's own hash.
    """
    rank = np.minimum(np.log2(n_sets) * 4, 127).astype(np.uint64)
    return ((rank << np.uint64(56)) | (shingles >> np.uint64(8))).view(np.int64)


def document_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id, n_shingles and set_id (NULL for an empty set) of each row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(x.as_py(), width, hashes) for x in batch[1]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch[0],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                ],
                ["doc_id", "n_shingles", "set_id"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(describe, "doc_id long, n_shingles long, set_id long")


def linkable_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets that may have a partner: set_id, n, shared, n_prefix.

    ``shared`` holds the shingles that other sets have too, rarest first.
    Partners share one of their first ``n_prefix``.
    """

    def owned(batches: Iterator[pa.RecordBatch]) -> Iterator[Owned]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            for text in batch[0]:
                shingles = shingle_set(text.as_py(), width, hashes)
                name = _set_id(shingles)
                if name not in seen:
                    if len(seen) >= 500_000:
                        seen.clear()
                    seen.add(name)
                    yield name, shingles, np.zeros(len(shingles), np.int32)

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        keys, owners, _ = opened(rows)
        order = np.lexsort((owners, keys))
        keys, owners = keys[order], owners[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])]
        keys, owners = keys[new], owners[new]
        _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
        times = times[which]
        more = times > 1
        return pd.DataFrame({"set_id": owners[more], "shingle": by_rarity(keys[more], times[more])})

    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shared = (
        bucketed(docs.select(F.col("text").cast("binary")), owned, n_buckets(total))
        .groupBy("bucket")
        .applyInPandas(repeated, "set_id long, shingle long")
    )
    sizes = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("n_shingles").alias("n"))
    needed = F.ceil(F.col("n") * percent / 100)
    return (
        shared.groupBy("set_id")
        .agg(F.sort_array(F.collect_list("shingle")).alias("_shared"))
        .join(sizes, "set_id")
        .where(F.size("_shared") >= needed)
        .select(
            "set_id",
            "n",
            F.col("_shared").alias("shared"),
            (F.size("_shared") - needed + 1).cast("int").alias("n_prefix"),
        )
    )


def link_sets(ids: np.ndarray, sizes: np.ndarray, shared: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among the given sets that connect all that are connected."""
    by_size = np.argsort(sizes, kind="stable")
    ids, sizes, shared = ids[by_size], sizes[by_size], [shared[k] for k in by_size]
    n = len(ids)
    owner = np.repeat(np.arange(n), [len(s) for s in shared])
    _, token = np.unique(np.concatenate(shared), return_inverse=True)
    bounds = np.r_[0, np.cumsum([len(s) for s in shared])]
    tokens = [np.sort(token[a:b]) for a, b in zip(bounds, bounds[1:])]
    order = np.argsort(token, kind="stable")
    lists = np.split(owner[order], np.cumsum(np.bincount(token))[:-1])  # sets by size, per shingle
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def read(some: np.ndarray) -> np.ndarray:
        return np.bincount(np.concatenate([lists[t] for t in some]), minlength=n) if len(some) else 0

    links: list[tuple[int, int]] = []
    counts, before = np.zeros(n, np.int64), np.zeros(0, np.int64)
    # Similar sets tend to share their smallest shingle, so they become neighbours.
    for x in sorted(range(n), key=lambda k: tuple(tokens[k][:3])):
        gone = np.setdiff1d(before, tokens[x], assume_unique=True)
        come = np.setdiff1d(tokens[x], before, assume_unique=True)
        if len(gone) + len(come) < len(tokens[x]):
            counts = counts - read(gone) + read(come)
        else:
            counts = read(tokens[x])
        before = tokens[x]
        # Sizes outside this block cannot reach the similarity.
        low = np.searchsorted(sizes, -(-sizes[x] * percent // 100))
        high = np.searchsorted(sizes, sizes[x] * 100 // percent, side="right")
        common = counts[low:high]
        for y in np.flatnonzero(100 * common >= percent * (sizes[x] + sizes[low:high] - common)) + low:
            a, b = find(x), find(int(y))
            if a != b:
                root[b] = a
                links.append((int(ids[x]), int(ids[y])))
    return links


def similar_sets(linkable: DataFrame, percent: int = PERCENT, per_task: int = SETS_PER_TASK) -> DataFrame:
    """Edges (a, b) between set ids that connect all similar sets."""
    first = linkable.select(
        "set_id", F.explode(F.slice("shared", F.lit(1), F.col("n_prefix"))).alias("_shingle")
    )
    heads = first.groupBy("_shingle").agg(F.min("set_id").alias("a"), F.count("set_id").alias("_n"))
    meets = first.join(heads.where("_n > 1"), "_shingle").select("a", F.col("set_id").alias("b"))
    found = components(meets)
    sizes = found.groupBy("component").agg(F.count("node").alias("_m"))
    # Stored with their sizes, so the long lists of shingles are joined only once.
    groups = stored(found.join(sizes, "component"), "groups")
    n_bundles = groups.count() // per_task + 1
    n_blocks = F.ceil(F.col("_m") * 2 / per_task)
    large = F.col("_m") > per_task
    block = F.pmod(F.xxhash64("set_id"), n_blocks)
    others = F.transform(
        F.sequence(F.lit(0).cast("long"), n_blocks - 1),
        lambda j: F.struct(F.least(block, j).alias("i"), F.greatest(block, j).alias("j")),
    )
    # Small groups share tasks.  In a large one, each pair of blocks is a task.
    tasks = F.when(large, F.filter(others, lambda t: t["i"] < t["j"])).otherwise(
        F.array(F.struct(F.lit(-1).cast("long").alias("i"), F.lit(-1).cast("long").alias("j")))
    )
    placed = (
        linkable.join(groups, F.col("set_id") == F.col("node"))
        .select(
            F.when(large, F.col("component"))
            .otherwise(F.pmod(F.xxhash64("component"), F.lit(n_bundles)))
            .alias("_group"),
            F.explode(tasks).alias("_task"),
            "set_id",
            "n",
            "shared",
        )
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = link_sets(
            rows["set_id"].to_numpy(), rows["n"].to_numpy(), list(rows["shared"]), percent
        )
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    return placed.groupBy("_group", "_task").applyInPandas(link, "a long, b long")


def near_copy_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at least ``percent``
    similarity reach, the row's own included.  Texts without words are linked
    with nothing.  Repeated rows are in the same component; NULL ids name a
    component only if it has no other.
    """
    sets = stored(document_sets(docs, width), "sets")
    linkable = stored(linkable_sets(docs, sets, width, percent), "linkable")
    joined = components(similar_sets(linkable, percent))
    grouped = sets.join(joined, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("_group")
    )
    least = grouped.where("_group IS NOT NULL").groupBy("_group").agg(F.min("doc_id").alias("_least"))
    return grouped.join(least, "_group", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_least")).alias("component_id"),
    )
