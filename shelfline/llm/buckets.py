"""Bring equal hash keys of many owners together in compact binary rows.

Shingles and seeds outnumber documents a hundredfold, and one Spark row for
each would multiply the size of a shuffle.  Instead a task gathers the keys of
many owners, sorts them into key ranges (buckets), and emits one row per bucket
with the keys, owners and positions as binary columns.  Keys are sorted and held
as distances from the one before, in as many bytes as the row's widest needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

KEYS_PER_ROW_SET = 2_000_000  # keys a task gathers before it emits rows
KEYS_PER_BUCKET = 1_000_000
SCHEMA = "bucket int, owners binary, which binary, keys binary, places binary"

# (owner id, keys, places) of one document.
Owned = tuple[int, np.ndarray, np.ndarray]


def n_buckets(n_keys: int) -> int:
    """Buckets for a known total of keys, each small enough for one task."""
    return n_keys // KEYS_PER_BUCKET + 1


def _narrow(values: np.ndarray) -> bytes:
    """Numbers in 2 bytes each if all fit, else in 4."""
    return values.astype("<u2" if values.max() < 1 << 16 else "<u4").tobytes()


def _wide(raw: bytes, n: int) -> np.ndarray:
    return np.frombuffer(raw, f"<u{len(raw) // n}").astype(np.int64) if raw else np.zeros(n, np.int64)


def _packed(steps: np.ndarray) -> bytes:
    """Distances between keys: a byte with their width, and the distances."""
    width = -(-int(steps[1:].max(initial=1)).bit_length() // 8)
    parts = steps.astype("<u8").view(np.uint8).reshape(-1, 8)
    return bytes([width]) + parts[0].tobytes() + parts[1:, :width].tobytes()


def _keys(raw: bytes) -> np.ndarray:
    width = raw[0]
    steps = np.zeros((1 + (len(raw) - 9) // width, 8), np.uint8)
    steps[0] = np.frombuffer(raw[1:9], np.uint8)
    steps[1:, :width] = np.frombuffer(raw[9:], np.uint8).reshape(-1, width)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _rows(gathered: list[Owned], buckets: int) -> pa.RecordBatch:
    keys = np.concatenate([k for _, k, _ in gathered])
    places = np.concatenate([p for _, _, p in gathered]).astype(np.int32)
    which = np.repeat(np.arange(len(gathered), dtype=np.int32), [len(k) for _, k, _ in gathered])
    owners = np.array([o for o, _, _ in gathered], np.int64)
    order = np.argsort(keys, kind="stable")
    keys, places, which = keys[order], places[order], which[order]
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    out: dict[str, list] = {"bucket": [], "owners": [], "which": [], "keys": [], "places": []}
    for a, b in zip(starts, np.r_[starts[1:], len(keys)]):
        used, local = np.unique(which[a:b], return_inverse=True)
        out["bucket"].append(int(bucket[a]))
        out["owners"].append(owners[used].tobytes())
        out["which"].append(_narrow(local))
        out["keys"].append(_packed(np.r_[keys[a], np.diff(keys[a:b])]))
        out["places"].append(_narrow(places[a:b]) if places[a:b].any() else b"")
    kinds = [pa.int32(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays(
        [pa.array(v, t) for v, t in zip(out.values(), kinds)], list(out)
    )


def bucketed(
    docs: DataFrame, owned: Callable[[Iterator[pa.RecordBatch]], Iterator[Owned]], buckets: int
) -> DataFrame:
    """The keys that ``owned`` draws from ``docs``, one row per bucket and gathering."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, n = [], 0
        for item in owned(batches):
            if len(item[1]):
                gathered.append(item)
                n += len(item[1])
            if n >= KEYS_PER_ROW_SET:
                yield _rows(gathered, buckets)
                gathered, n = [], 0
        if gathered:
            yield _rows(gathered, buckets)

    return docs.mapInArrow(emit, SCHEMA)


def opened(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, owners, places) of the rows of one bucket."""
    keys = [_keys(x) for x in rows["keys"]]
    owners = [
        np.frombuffer(o, np.int64)[_wide(w, len(k))]
        for o, w, k in zip(rows["owners"], rows["which"], keys)
    ]
    places = [_wide(p, len(k)) for p, k in zip(rows["places"], keys)]
    return tuple(map(np.concatenate, (keys, owners, places)))
