"""Shared pieces of the streaming jobs: file stream sources and bounded runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.sources.tables import SCHEMAS


def table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A landed table read as a file stream.

    ``<root>/<name>.parquet`` may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a file as well as a folder.
    return reader.parquet(f"{root}/{name}.parque[t]")


def folder_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream with the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def append(rows: DataFrame, path: str, time_col: str) -> None:
    """Append ``rows`` to the Parquet table at ``path``, one folder per UTC month of ``time_col``.

    The rows of a month go to few files, and a large month is split over
    several tasks.
    """
    monthly = rows.withColumn("month", F.date_format(time_col, "yyyy-MM"))
    monthly.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(path)


def run_available(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    stop_after_batches: int | None = None,
) -> None:
    """Process everything available now through ``batch_fn`` and stop.

    Progress lives in ``checkpoint``; rerunning with the same checkpoint
    resumes after the last committed batch.  ``stop_after_batches`` stops
    early, as an interrupted run would.
    """
    seen = {"n": 0}

    def guarded(df: DataFrame, epoch: int) -> None:
        batch_fn(df, epoch)
        seen["n"] += 1

    writer = stream.writeStream.foreachBatch(guarded).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while seen["n"] < stop_after_batches and query.isActive:
            query.awaitTermination(0.2)
            if query.exception() is not None:
                raise query.exception()
    finally:
        query.stop()
