"""Maintained tables: a streaming aggregate kept as an idempotent change log.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key that changed.  ``foreachBatch`` writes those rows once, to a
fresh folder ``<table>/changes/batch_id=<n>/attempt=<id>``.  Spark replays a
batch that failed before its commit with the same rows, so every complete
attempt of a batch holds the same rows; readers take exactly one complete
attempt per batch (the first by name), which makes the log exactly-once
without ever overwriting or deleting a file.  Progress and aggregation state
live in the query's checkpoint, so a stopped query restarts where it left off
without losing or double counting rows.

The current table is the latest change of every key (``current``).
``compact`` folds the log up to its newest batch into a snapshot
``snapshots/upto=<n>/attempt=<id>``; later reads take that snapshot plus only
the batches after it, so reading stays proportional to the table plus recent
changes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changes_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/changes"


def snapshots_path(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/snapshots"


def attempt_path(folder: str, key: str, n: int) -> str:
    """A fresh attempt folder for item ``n`` of a ``key=<n>`` layout."""
    return f"{folder}/{key}={n}/attempt={uuid.uuid4().hex}"


def complete_attempts(spark: SparkSession, folder: str, key: str) -> dict[int, str]:
    """For each ``key=<n>`` below ``folder``, the first complete attempt folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return {}
    chosen: dict[int, str] = {}
    for item in fs.listStatus(root):
        name = item.getPath().getName()
        if not (name.startswith(key + "=") and name.split("=", 1)[1].isdigit()):
            continue
        attempts = sorted(
            a.getPath().getName()
            for a in fs.listStatus(item.getPath())
            if a.getPath().getName().startswith("attempt=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            chosen[int(name.split("=", 1)[1])] = f"{folder}/{name}/{attempts[0]}"
    return chosen


def read_attempts(spark: SparkSession, folder: str, key: str, keep=lambda n: True) -> DataFrame | None:
    """One complete attempt of every item that ``keep`` accepts, with its ``key`` column."""
    paths = [p for n, p in sorted(complete_attempts(spark, folder, key).items()) if keep(n)]
    if not paths:
        return None
    return spark.read.option("basePath", folder).parquet(*paths).drop("attempt")


def write_changes(table_root: str):
    """A ``foreachBatch`` function that stores one batch's changed rows once."""

    def _write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(
            attempt_path(changes_path(table_root), "batch_id", batch_id)
        )

    return _write


def run_to_end(stream: DataFrame, table_root: str, checkpoint: str, *, mode: str = "update") -> None:
    """Process everything the source has now, then stop (restartable)."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_changes(table_root))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values]
    )


def _log_after_snapshot(spark: SparkSession, table_root: str, upto_max: int | None = None) -> DataFrame:
    snaps = complete_attempts(spark, snapshots_path(table_root), "upto")
    if upto_max is not None:
        snaps = {n: p for n, p in snaps.items() if n <= upto_max}
    base = max(snaps) if snaps else -1
    changes = read_attempts(
        spark,
        changes_path(table_root),
        "batch_id",
        lambda n: n > base and (upto_max is None or n <= upto_max),
    )
    parts = []
    if snaps:
        parts.append(
            spark.read.parquet(snaps[base]).withColumn("batch_id", F.lit(base))
        )
    if changes is not None:
        parts.append(changes)
    if not parts:
        raise ValueError(f"maintained table {table_root} has no data yet")
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    return log


def current(spark: SparkSession, table_root: str, keys: list[str]) -> DataFrame:
    """The latest row of every key: newest snapshot plus the changes after it."""
    return _latest(_log_after_snapshot(spark, table_root), keys)


def compact(spark: SparkSession, table_root: str, keys: list[str]) -> int | None:
    """Write the current table up to the newest batch as a snapshot; return that batch id."""
    batches = complete_attempts(spark, changes_path(table_root), "batch_id")
    if not batches:
        return None
    upto = max(batches)
    if upto in complete_attempts(spark, snapshots_path(table_root), "upto"):
        return upto
    table = _latest(_log_after_snapshot(spark, table_root, upto), keys)
    table.write.mode("errorifexists").parquet(attempt_path(snapshots_path(table_root), "upto", upto))
    return upto


def fold_changes(changes: DataFrame, keys: list[str], order: str = "change_id") -> DataFrame:
    """The table that a log of whole-row changes leaves: each key's last change.

    ``removed`` marks changes that take a row out.  A NULL in the last change
    stays NULL.
    """
    values = [c for c in changes.columns if c not in (*keys, order, "removed")]
    last = F.max_by(F.struct("removed", *values), order).alias("_last")
    return (
        changes.groupBy(*keys)
        .agg(last)
        .where("NOT _last.removed")
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])
    )


def rows_after_changes(
    changes: DataFrame, table_root: str, keys: list[str], order: str = "change_id", upto: int | None = None
) -> DataFrame:
    """The table after all changes, or those up to ``upto``: newest snapshot plus what follows it."""
    spark = changes.sparkSession
    snapshots = complete_attempts(spark, snapshots_path(table_root), "upto")
    if upto is not None:
        changes = changes.where(F.col(order) <= upto)
        snapshots = {n: p for n, p in snapshots.items() if n <= upto}
    if snapshots:
        base = max(snapshots)
        rows = spark.read.parquet(snapshots[base])
        rows = rows.withColumns({order: F.lit(base).cast("long"), "removed": F.lit(False)})
        changes = changes.where(F.col(order) > base).unionByName(rows)
    return fold_changes(changes, keys, order)


def compact_changes(
    changes: DataFrame, table_root: str, keys: list[str], order: str = "change_id", upto: int | None = None
) -> int | None:
    """Fold the log up to a change (the newest by default) into a snapshot; return that change.

    The snapshot takes the place of the folded changes when it is complete, all
    at once; after a stop before that, readers still use what they used before.
    An empty log has no snapshot.
    """
    if upto is None:
        upto = changes.agg(F.max(order)).first()[0]
    if upto is None or upto in complete_attempts(changes.sparkSession, snapshots_path(table_root), "upto"):
        return upto
    table = rows_after_changes(changes, table_root, keys, order, upto)
    table.write.mode("errorifexists").parquet(attempt_path(snapshots_path(table_root), "upto", upto))
    return upto
