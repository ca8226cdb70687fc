"""Session helpers: where a job may put intermediate and streaming state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from the session (``spark.checkpoint.dir`` or the
    SparkContext's checkpoint directory).  Jobs that need to cut lineage or keep
    streaming progress put their files below it, so they survive the loss of
    any executor.  On a cluster a session without one is refused; only a
    local-mode session, whose tasks all run in this process, gets a fresh
    folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors"
            )
        # Local mode runs every task in this process, so a folder of this
        # machine is shared by all of them.
        root = tempfile.mkdtemp(prefix="shelfline-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made with ``scratch_path`` in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


# Settings the jobs are designed for at scale.  Adaptive execution re-plans
# from measured shuffle sizes: it coalesces small partitions, splits skewed
# join partitions (a product or customer holding a large share of reviews),
# and turns a join into a broadcast only when the measured side is small.
SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_scale_settings(spark: SparkSession) -> None:
    """Set ``SCALE_SETTINGS`` on a session, leaving values the user already set."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
