"""Session settings the jobs rely on, and where they keep their own output.

All times are UTC.  Jobs pin the session time zone to UTC so that day
boundaries, ``date_format`` and ``to_date`` agree with the stored instants,
and they enable adaptive execution so skewed keys (one repository may hold a
third of a table) are split at run time.  Rows go to Python functions in
batches of a few megabytes, since a count of rows does not bound long texts.

Jobs that write (publishing, compaction, streams) need a shared folder every
executor can reach.  They take it from ``spark.checkpoint.dir`` as the cluster
names it.  Only a local-mode session without that setting gets a fresh
private folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings for times, adaptive execution and batches that every job assumes."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    When neither is set and the session runs in local mode, a private folder
    is registered as the context's checkpoint dir (the session setting
    cannot change at run time), so ``DataFrame.checkpoint`` works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapseries-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"
