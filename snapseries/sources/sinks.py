"""Versioned tables: replace a derived table without exposing partial output.

Plain Parquet has no atomic replace, so a table is a folder of immutable
versions plus a small version log::

    <store>/v=<version>/part-*.parquet   one complete copy per version
    <store>/_versions/part-*.parquet     (version, path, note), appended last

A writer writes a complete new version first (Spark's commit protocol adds
``_SUCCESS`` when every task has committed) and only then appends one row to
the version log.  A reader takes the newest logged version, so it sees the
previous complete version or the new one, never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version long, path string, note string"


class StoreExistsError(RuntimeError):
    """Raised when a publish would silently replace an existing stored table."""


def stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet rows below ``path``, or None when nothing was ever written there."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException:
        return None


def versions(spark: SparkSession, store: str) -> DataFrame | None:
    """The version log of a store, or None when nothing was ever published."""
    return stored(spark, f"{store.rstrip('/')}/_versions", _LOG_SCHEMA)


def latest_version(spark: SparkSession, store: str) -> tuple[int, str] | None:
    """(version, path) of the newest complete version, or None."""
    log = versions(spark, store)
    newest = None if log is None else log.agg(F.max(F.struct("version", "path"))).first()[0]
    return newest and (newest["version"], newest["path"])


def read_latest(spark: SparkSession, store: str) -> DataFrame | None:
    """Rows of the newest complete version, or None when the store is empty."""
    newest = latest_version(spark, store)
    return newest and spark.read.parquet(newest[1])


def publish(df: DataFrame, store: str, *, replaces: bool, note: str = "") -> str:
    """Write ``df`` as the store's new complete version and return its path.

    ``replaces`` states that the caller derived ``df`` from the store's
    current content (it named the previous aggregate).  When it is False and
    the store already holds a version, nothing is written and
    :class:`StoreExistsError` is raised, so a run that forgot its input
    cannot wipe history.
    """
    spark, store = df.sparkSession, store.rstrip("/")
    current = latest_version(spark, store)
    if current is not None and not replaces:
        raise StoreExistsError(f"{store} already holds version {current[0]}; name it as the previous aggregate")
    version = max(int(time.time() * 1000), current[0] + 1 if current else 0)
    path = f"{store}/v={version}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(version, path, note)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/_versions")
    return path


def append_snapshot(df: DataFrame, root: str, kind: str) -> bool:
    """Append rows as a time-stamped snapshot, partitioned by snapshot date.

    Nothing is written when ``df`` is empty.  ``repo`` and ``snapshot_time``
    stay ordinary columns, so ``spark.read.parquet(root/kind)`` loads it.
    Returns whether anything was written.
    """
    if df.isEmpty():
        return False
    # Rows of one date go to few files, and a large date is split over several tasks.
    (
        df.withColumn("snapshot_date", F.to_date("snapshot_time"))
        .hint("rebalance", "snapshot_date")
        .write.mode("append")
        .partitionBy("snapshot_date")
        .parquet(f"{root.rstrip('/')}/{kind}")
    )
    return True


def replace_keys(df: DataFrame, store: str, keys: list[str], note: str = "") -> str:
    """Publish a version in which the key groups present in ``df`` are replaced.

    Rows of keys absent from ``df`` are carried over from the current
    version; a key present in ``df`` keeps exactly its new rows.  The key
    list of ``df`` is small next to the table, and the anti join that drops
    the replaced keys is planned by Spark (broadcast when it measures small).
    """
    spark = df.sparkSession
    current = read_latest(spark, store)
    if current is None:
        return publish(df, store, replaces=False, note=note)
    kept = current.join(df.select(*keys).distinct(), keys, "left_anti")
    return publish(kept.unionByName(df.select(*current.columns)), store, replaces=True, note=note)
