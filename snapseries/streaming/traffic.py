"""Keep the daily traffic table current as fragments land.

Each micro-batch appends the fragments it brings, one row per snapshot and
day, to plain Parquet files by month, and lists the snapshots it has seen to
hold a day after their own time.  The daily table is what a reader makes of
both: the greatest value per day over all snapshots not listed and the
aggregate stored before.  So a snapshot that turns out bad in a later batch
loses the rows it brought earlier, and a batch replayed after a stop changes
nothing.  No watermark is used: a snapshot landing a year late still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.operators import reconcile as rc
from snapseries.session import prepare, run_folder
from snapseries.sources import sinks
from snapseries.sources import snapshot_files as sf
from snapseries.sources.tables import METRICS, SCHEMAS, Tables
from snapseries.streaming.common import append, run_available, table_stream

TRAFFIC_COLS = ["repo", "time", *METRICS]


def current_table(spark: SparkSession, store: str, future_log: str) -> DataFrame:
    """The daily table as of the last finished batch."""
    landed = sinks.stored(spark, f"{store}/landed", SCHEMAS["traffic_fragments"])
    listed = sinks.stored(spark, future_log)
    if landed is not None and listed is not None:
        landed = landed.join(listed.select("repo", "snapshot_time").distinct(), ["repo", "snapshot_time"], "left_anti")
    base = sinks.read_latest(spark, f"{store}/base")
    if landed is None and base is None:
        return spark.createDataFrame([], SCHEMAS["prior_traffic"])
    return rc.merge_aggregate(base, landed).select(*TRAFFIC_COLS)


def keep_fragments(fragments: DataFrame, store: str, future_log: str) -> None:
    """Append one batch of fragments, and first the snapshots that it shows to be bad."""
    future = fragments.where("time > snapshot_time").groupBy("repo", "snapshot_time").agg(F.max("time").alias("max_time"))
    future.write.mode("append").parquet(future_log)
    days = fragments.groupBy("repo", "snapshot_time", "time").agg(*[F.max(m).alias(m) for m in METRICS])
    append(days, f"{store}/landed", "time")


def seed(spark: SparkSession, prior: DataFrame | None, store: str) -> None:
    if prior is not None and sinks.latest_version(spark, f"{store}/base") is None:
        sinks.publish(prior.select(*TRAFFIC_COLS), f"{store}/base", replaces=False, note="initial aggregate")


def merge_stream(
    spark: SparkSession,
    fragments: DataFrame,
    prior: DataFrame | None,
    store: str,
    checkpoint: str,
    future_log: str,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Fold a fragment stream into the table at ``store`` and return it.

    ``prior`` seeds an empty store.  Snapshots holding a future day are
    listed in ``future_log``.
    """
    seed(spark, prior, store)
    run_available(
        fragments, lambda batch, _: keep_fragments(batch, store, future_log), checkpoint, stop_after_batches=stop_after_batches
    )
    return current_table(spark, store, future_log)


def merge_file_stream(
    spark: SparkSession,
    folder: str,
    prior: DataFrame | None,
    store: str,
    checkpoint: str,
    violations_log: str,
    future_log: str,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Keep the daily table current from fragment CSV files landing in ``folder``.

    Files breaking the declared layout are listed in ``violations_log`` and
    give no rows; the others are parsed by column name and folded in like
    the table stream.
    """
    seed(spark, prior, store)
    files = sf.stream_files(spark, folder, f"_{sf.FRAGMENT}.csv", max_files_per_trigger)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        sf.schema_violations(batch).withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(violations_log)
        keep_fragments(sf.scan_fragments(batch), store, future_log)

    run_available(files, on_batch, checkpoint, stop_after_batches=stop_after_batches)
    return current_table(spark, store, future_log)


def future_snapshots_listed(spark: SparkSession, future_log: str) -> DataFrame:
    """Snapshots the stream set aside, each once with its latest day."""
    return spark.read.parquet(future_log).groupBy("repo", "snapshot_time").agg(F.max("max_time").alias("max_time"))


def stream_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Run the fragment stream over the landed tables and return the final daily table."""
    t = Tables(prepare(spark), root)
    run = run_folder(spark, "stream_traffic")
    return merge_stream(
        spark, table_stream(spark, root, "traffic_fragments"), t.prior_traffic, run, f"{run}/checkpoint", f"{run}/future_snapshots"
    )
