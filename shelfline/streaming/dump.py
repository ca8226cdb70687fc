"""Streaming load: keep the catalog current while dump files arrive.

A dump file can arrive in several Parquet files and a record can span two of
them, so a micro-batch alone cannot tell which record its first lines belong
to.  Each batch therefore first stores its lines, once per attempt, under
``<state>/lines/batch_id=<n>/attempt=<id>``; readers take one complete attempt
per batch, so a restarted query neither loses nor repeats lines.

``advance_catalog`` then takes in the stored lines that are new, up to the last
record that has begun: that record stays open until the next one begins or the
stream ends.  Only new rows are written.  How far it came is part of the catalog's
commit, so a stop between storing and taking in repeats nothing.  Edges to products
that have not arrived wait under ``<state>/waiting`` and are released when they do.

Lines that arrive late, before others already taken in, could change what came
first; then the catalog is loaded anew from all stored lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from shelfline.plans.ingest import ParsedDump, kept_asins, similar_mentions
from shelfline.plans.integrity import row_counts
from shelfline.plans.normalize import build_catalog
from shelfline.plans.pipeline import commit_change, reject_bad_records, replace_catalog, rows_to_add
from shelfline.schema import CATALOG_TABLES
from shelfline.sources import catalog_store as store
from shelfline.sources.dump import KIND_ID, LATIN1, decode_lines
from shelfline.streaming.maintained import attempt_path, read_attempts

META_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", BinaryType(), True),
    ]
)


def dump_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Dump lines read as a stream of Parquet files."""
    return (
        spark.readStream.schema(META_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _stage_batch(
    state_root: str, encoding: str, catalog_root: str | None = None, refresh_every: int = 0
):
    def _process(batch: DataFrame, batch_id: int) -> None:
        path = attempt_path(f"{state_root}/lines", "batch_id", batch_id)
        batch.write.mode("errorifexists").parquet(path)
        if catalog_root is not None and refresh_every and (batch_id + 1) % refresh_every == 0:
            advance_catalog(batch.sparkSession, state_root, catalog_root, encoding)

    return _process


def _last_opener(lines: DataFrame, encoding: str) -> int | None:
    """The line_id of the last line that begins a record."""
    some = lines.where(F.contains("line", F.lit(b"Id:")))
    return decode_lines(some, encoding).where(F.col("kind") == KIND_ID).agg(F.max("line_id")).first()[0]


def _continues(lines: DataFrame, taken: dict, encoding: str) -> bool:
    """Whether the first of the new lines belongs to a record already taken in."""
    first = lines.orderBy("line_id").limit(1)
    same_file = first.where(F.col("file_name").eqNullSafe(F.lit(taken["file"])))
    return bool(decode_lines(same_file, encoding).where(F.col("kind") != KIND_ID).head(1))


def advance_catalog(
    spark: SparkSession, state_root: str, catalog_root: str, encoding: str = LATIN1, *, to_end: bool = False
) -> None:
    """Take the lines that have arrived into the catalog; with ``to_end`` the open record too."""
    lines = read_attempts(spark, f"{state_root}/lines", "batch_id")
    if lines is None:
        raise ValueError(f"no dump batch has been staged under {state_root}")
    lines = lines.drop("batch_id")
    base = store.latest_commit(spark, catalog_root) or {}
    taken, new = base.get("stream"), lines
    if taken:
        new = lines.where(F.col("line_id") > taken["upto"])
        late = lines.where(F.col("line_id") <= taken["upto"]).count() != taken["lines"]
        if late or _continues(new, taken, encoding):
            taken, new = None, lines
    if not to_end:
        new = new.where(F.col("line_id") < (_last_opener(new, encoding) or 0))
    n_lines, upto, file = new.agg(F.count("line_id"), F.max("line_id"), F.max_by("file_name", "line_id")).first()
    if not n_lines and (taken or not to_end):
        return
    dump = ParsedDump(new, encoding).persist()
    try:
        reject_bad_records(dump)
        before = taken or {"lines": 0, "records": 0, "reviews": 0}
        mentions, targets = similar_mentions(dump.kept).distinct(), kept_asins(dump.kept)
        if taken:
            cat = store.open_commit(spark, catalog_root, base)
            mentions = mentions.union(spark.read.parquet(taken["waiting"])).distinct()
            targets = targets.union(cat["products"].select("asin"))
        waiting = f"{state_root}/waiting/{uuid.uuid4().hex}"
        mentions.join(targets.withColumnRenamed("asin", "similar_asin"), "similar_asin", "left_anti").select(
            "asin", "similar_asin"
        ).write.parquet(waiting)
        progress = {
            "upto": upto,
            "file": file,
            "lines": before["lines"] + n_lines,
            "records": before["records"] + dump.kept.count(),
            "reviews": before["reviews"] + dump.reviews().count(),
            "waiting": waiting,
        }
        if taken:
            added = rows_to_add(dump, cat, before["records"] + 1, before["reviews"] + 1, mentions)
            commit_change(spark, catalog_root, base, added, stream=progress)
        else:
            replace_catalog(spark, build_catalog(dump), catalog_root, stream=progress)
    finally:
        dump.unpersist()


def refresh_catalog(
    spark: SparkSession, state_root: str, catalog_root: str, encoding: str = LATIN1
) -> DataFrame:
    """Take in every line that has arrived; returns the catalog's row counts."""
    advance_catalog(spark, state_root, catalog_root, encoding, to_end=True)
    n_records = store.latest_commit(spark, catalog_root)["stream"]["records"]
    records = spark.range(1).select(
        F.lit("records").alias("table_name"), F.lit(n_records).cast("long").alias("n_rows")
    )
    return row_counts(store.read_catalog(spark, catalog_root), CATALOG_TABLES).unionByName(records)


def stream_load(
    spark: SparkSession,
    source_folder: str,
    state_root: str,
    catalog_root: str,
    *,
    encoding: str = LATIN1,
    refresh_every: int = 0,
) -> DataFrame:
    """Process every dump file available now, then refresh and commit the catalog.

    With ``refresh_every`` = n the catalog also takes in what has arrived after
    every n-th micro-batch, for streams that run continuously.  Returns
    table_name, n_rows for the five tables plus 'records'.
    """
    query = (
        dump_stream(spark, source_folder)
        .writeStream.option("checkpointLocation", f"{state_root}/checkpoint")
        .foreachBatch(_stage_batch(state_root, encoding, catalog_root, refresh_every))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return refresh_catalog(spark, state_root, catalog_root, encoding)
