"""Reading the raw metadata dump.

The dump arrives as a table of lines (``line_id``, ``file_name``, ``line_no``,
``line`` bytes), ``line_id`` giving dump order.  A record starts at a line
that begins with ``Id:`` and runs to the line before the next one or to the
end of its file; lines of a file before its first ``Id:`` line (the preamble)
belong to no record.

Every line is decoded, stripped and labelled by its leading text once, in one
narrow stage.  Lines then learn their record through a bucketed forward fill
over ``line_id`` (see ``operators.ordered``), so no file and no record has to
fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.text import REVIEW_LINE_PATTERN, split_ws, strip_ws
from shelfline.operators.ordered import DEFAULT_BUCKET_WIDTH, bucket_of, fill_forward
from shelfline.operators.sizing import broadcast_if_small

LATIN1 = "ISO-8859-1"

# Line labels, tested in this order; the first match wins.
KIND_ID = "id"
KIND_ASIN = "asin"
KIND_TITLE = "title"
KIND_GROUP = "group"
KIND_SALESRANK = "salesrank"
KIND_SIMILAR = "similar"
KIND_PATH = "path"
KIND_REVIEW = "review"
KIND_DISCONTINUED = "discontinued"
KIND_OTHER = "other"

# Leading text of each labelled line kind, in matching order.
LINE_PREFIXES = [
    ("Id:", KIND_ID),
    ("ASIN:", KIND_ASIN),
    ("title:", KIND_TITLE),
    ("group:", KIND_GROUP),
    ("salesrank:", KIND_SALESRANK),
    ("similar:", KIND_SIMILAR),
    ("|", KIND_PATH),
]

# Marker that drops a whole record when it appears in an unlabelled line.
DISCONTINUED_MARKER = "discontinued product"


def line_kind(text: Column) -> Column:
    """Label a stripped line by its leading text."""
    kind = None
    for prefix, name in LINE_PREFIXES:
        cond = text.startswith(prefix)
        kind = F.when(cond, name) if kind is None else kind.when(cond, name)
    return (
        kind.when(text.rlike(REVIEW_LINE_PATTERN), KIND_REVIEW)
        .when(text.contains(DISCONTINUED_MARKER), KIND_DISCONTINUED)
        .otherwise(KIND_OTHER)
    )


def decode_lines(
    meta_lines: DataFrame,
    encoding: str = LATIN1,
    *,
    bucket_width: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Decode and strip every line and label it.

    Returns ``line_id, file_name, text, kind, toks`` (the white-space tokens
    of Id, ASIN, similar and review lines, NULL for others).  ``encoding`` is the charset of
    the dump bytes; Latin-1 maps each byte to one character, so UTF-8 input
    read that way shows multi-byte letters as mojibake, as the catalog expects.

    With ``bucket_width`` the raw lines are first hash-partitioned by their
    ``line_id`` bucket: that is the shuffle the record assignment needs anyway,
    and decoding after it spreads the text work over all tasks even when the
    dump arrives as a few large files.  ``partitions`` sets the number of
    shuffle partitions (default: the session's).
    """
    raw = meta_lines.select(
        F.col("line_id").cast("long").alias("line_id"), "file_name", "line"
    )
    if bucket_width is not None:
        bucket = bucket_of("line_id", bucket_width)
        raw = raw.repartition(partitions, bucket) if partitions else raw.repartition(bucket)
    if encoding.upper() in ("UTF-8", "UTF8"):
        # One malformed byte becomes a replacement character and stops nothing.
        decoded = F.make_valid_utf8(F.col("line").cast("string"))
    else:
        decoded = F.decode(F.col("line"), encoding)
    text = strip_ws(decoded)
    labelled = raw.select("line_id", "file_name", text.alias("text")).withColumn(
        "kind", line_kind(F.col("text"))
    )
    # Tokens are needed only for the lines whose fields are white-space
    # separated; they are split once here and read by every later step.
    tokenised = F.col("kind").isin(KIND_ID, KIND_ASIN, KIND_SIMILAR, KIND_REVIEW)
    return labelled.withColumn("toks", F.when(tokenised, split_ws(F.col("text"))))


def assign_records(lines: DataFrame, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Attach ``record_line_id`` (the line_id of the record's ``Id:`` line).

    Preamble lines are dropped.  A line belongs to the latest ``Id:`` line at or
    before it in dump order if that line is in the same file.
    """
    opener = F.when(
        F.col("kind") == KIND_ID,
        F.struct(F.col("line_id").alias("rid"), F.col("file_name").alias("file")),
    )
    filled = fill_forward(
        lines, "line_id", opener, "_rec", inclusive=True, bucket_width=bucket_width
    )
    return filled.where(F.col("_rec.file") == F.col("file_name")).select(
        F.col("_rec.rid").alias("record_line_id"), *lines.columns
    )


def record_lines(
    meta_lines: DataFrame,
    encoding: str = LATIN1,
    *,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    partitions: int | None = None,
) -> DataFrame:
    """Lines that belong to a record: ``record_line_id, line_id, file_name, text, kind, toks``."""
    return assign_records(
        decode_lines(meta_lines, encoding, bucket_width=bucket_width, partitions=partitions),
        bucket_width=bucket_width,
    )


def read_dump_files(spark, path: str) -> DataFrame:
    """Read raw dump text files into the line table (``meta_lines`` shape).

    Columns: line_id (position in the whole dump: files in path order, then
    line order), file_name (base name), line_no (1-based within its file) and
    line (the raw bytes without the final ``\\n``; a ``\\r`` before it stays).
    Gzip files are read directly.

    Lines keep their bytes because the text reader does not transcode: the
    string it produces holds the file's bytes, and a cast to binary returns
    them.  Positions are computed without moving lines: within one input
    split, ``monotonically_increasing_id`` is consecutive, so a line's offset
    in its split is its id minus the split's smallest id; a table with one row
    per split (bounded by the number of splits) gives each split its starting
    position.
    """
    from pyspark.sql import Window

    raw = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            F.col("value").cast("binary").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    pieces = raw.groupBy("_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    in_dump = Window.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = pieces.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(in_dump), F.lit(0)).alias("_dump_off"),
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_file_off"),
    )
    pos = F.col("_mid") - F.col("_first")
    return raw.join(broadcast_if_small(offsets), ["_path", "_block"]).select(
        (F.col("_dump_off") + pos).cast("long").alias("line_id"),
        F.col("_path").alias("file_name"),
        (F.col("_file_off") + pos + 1).cast("long").alias("line_no"),
        "line",
    )


def write_dump_files(meta_lines: DataFrame, folder: str) -> None:
    """Write a line table back out as dump text files, one folder per dump file.

    Each dump file becomes ``<folder>/dump_file=<file_name>/part-*.txt`` holding
    its lines in line order with their original bytes, each ended by ``\\n``.  The
    table is read once and the files are written in parallel.
    """
    (
        meta_lines.where(F.col("file_name").isNotNull())
        .select(F.col("file_name").alias("dump_file"), "line_id", "line")
        .repartition("dump_file")
        .sortWithinPartitions("dump_file", "line_id")
        .select("dump_file", F.col("line").cast("string").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("dump_file")
        .option("lineSep", "\n")
        .text(folder)
    )
