"""Pack token sequences of documents into training sequences of a fixed length.

Best-fit in supersteps.  Documents and the gaps of open sequences are kept in
length order.  A superstep takes the longest documents left and sweeps the gaps
for the successor of that length, the smallest gap that holds it; documents
that want the same gap go by rank, the gaps shrink, and the next superstep
follows.

Lengths are whole numbers up to the sequence length, so all documents of one
length, and all gaps of one size, are one run: (length, how many).  The sweeps
run over this table of runs, whose size depends on the sequence length only.
Spark does what grows with the corpus: it tokenizes, counts the lengths, ranks
the pieces within a length and gives each piece the place planned for its rank.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import stored

SEQUENCE_LENGTH = 2048
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
# How the vocabulary's byte-pair encoding splits a text first.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Written out in a text, this is one id and no ordinary text.
SPECIAL = {"<|endoftext|>": 50256}
RANK_BUCKETS = 64
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@cache
def load_encoding(folder: str):
    """The byte-level BPE of the vocabulary file in ``folder``, loaded once by a process."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(x): int(rank) for x, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@cache
def load_tokenizer(folder: str):
    """The same vocabulary in a library that is slower and takes any text."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, TOKENIZER))


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of a text and ``END_OF_TEXT``."""
    try:
        ids = load_encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a very long run of white space is too much for its pattern search
        ids = load_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_OF_TEXT).astype("<u4")


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first can be short."""
    first = length % size
    starts = ([0] if first else []) + list(range(first, length, size))
    return [(s, first if s == 0 and first else size) for s in starts]


def token_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenized documents cut into pieces of at most ``size`` ids.

    A document is its text's ids and ``END_OF_TEXT``; a NULL text is empty and
    gives that id alone.  Returns the columns of ``PIECES``; the checksum covers
    the piece's ids as little-endian 32-bit numbers.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                ids = token_ids(text.as_py() or "", folder)
                for k, (start, length) in enumerate(cut(len(ids), size)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[start : start + length])))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def plan_best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Where documents go, by length and rank: rows of
    (length, first rank, first sequence, offset), sorted by length and rank.

    Rank r of a row's range goes to sequence ``first sequence + r - first rank``.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]  # by gap: (first sequence, how many)
    plan, n_sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        gap = length
        while left:
            while gap <= size and not gaps[gap]:
                gap += 1
            if gap > size:  # nothing fits: open sequences, one per `size // length` documents
                gap, opened = size, -(-left // (size // length))
                gaps[size].append((n_sequences, opened))
                n_sequences += opened
            first, many = gaps[gap].pop()
            used = min(many, left)
            if used < many:
                gaps[gap].append((first + used, many - used))
            plan.append((length, rank, first, size - gap))
            gaps[gap - length].append((first, used))
            rank, left = rank + used, left - used
            gap = max(length, gap - length)  # the gap just made may be the next successor
    table = np.array(plan, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``_rank``, 0 to n-1 within each length.

    Ranks are counted in hashed buckets first, so that a length shared by a
    third of all pieces is still ranked by many tasks.
    """
    spread = pieces.withColumn(
        "_bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_BUCKETS))
    )
    by_length = Window.partitionBy("length").orderBy("_bucket")
    starts = (
        spread.groupBy("length", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(by_length) - F.col("_n"))
        .drop("_n")
    )
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    return (
        spread.withColumn("_nth", F.row_number().over(inside) - 1)
        .join(starts, ["length", "_bucket"])
        .withColumn("_rank", F.col("_before") + F.col("_nth"))
        .drop("_bucket", "_nth", "_before")
    )


def pack(
    docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Every piece of ``docs`` (doc_id, text) with its sequence_id and offset.

    Each sequence is filled from offset 0 without gaps.  Repeated rows and rows
    without an id are packed like any other.  No documents, no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_dir, size), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_best_fit(counts, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 44) | plan[:, 1]
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(keys, (length << 44) | rank, side="right") - 1
            columns = [batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            columns += [pa.array(plan[at, 2] + rank - plan[at, 1]), pa.array(plan[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return ranked_by_length(pieces).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
