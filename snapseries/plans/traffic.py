"""Traffic jobs: true daily views and clones, and what derives from them.

Every job takes ``(spark, root)``, reads the landed tables under ``root``
and returns one DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapseries.functions.timecols import MICROS_PER_DAY, format_forms
from snapseries.operators import reconcile as rc
from snapseries.operators import summary as sm
from snapseries.operators.ordering import global_rank
from snapseries.session import checkpoint_root, prepare, run_folder
from snapseries.sources import sinks
from snapseries.sources.tables import METRICS, Tables

TRAFFIC_COLS = ["repo", "time", *METRICS]


def history_from(fragments: DataFrame | None, prior: DataFrame | None) -> DataFrame:
    """traffic_history over given inputs (good fragments merged with the stored aggregate)."""
    return rc.traffic_history(fragments, prior).select(*TRAFFIC_COLS)


def traffic_history(spark: SparkSession, root: str) -> DataFrame:
    """One true count per repository and day from fragments and the stored aggregate."""
    t = Tables(prepare(spark), root)
    return history_from(t.traffic_fragments, t.prior_traffic)


def reconcile_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Daily maxima from fragments alone, nulls as zero, no snapshot excluded."""
    t = Tables(prepare(spark), root)
    return rc.reconcile_fragments(t.traffic_fragments).select(*TRAFFIC_COLS)


def future_samples(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose newest day lies after the moment they were taken."""
    t = Tables(prepare(spark), root)
    return rc.future_snapshots(t.traffic_fragments).select("repo", "snapshot_time", "max_time", "rows")


def select_metric_family(spark: SparkSession, root: str, family: str = "views") -> DataFrame:
    """Daily traffic projected onto one metric pair (views by default)."""
    return rc.select_metric_family(traffic_history(spark, root), family)


def traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time sums of the daily metrics per repository."""
    return sm.traffic_totals(traffic_history(spark, root))


def fleet_traffic_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Repositories ranked by all-time summed daily unique views, ties by name."""
    checkpoint_root(spark)
    totals = traffic_totals(spark, root)
    ranked = global_rank(totals, [F.col("views_unique").desc(), F.col("repo").asc()])
    return ranked.select("repo", "rank", "views_unique", "clones_unique")


def order_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic numbered in time order within each repository.

    ``seq`` is a per-repository running count of days: a key's days are
    bounded by the calendar, so this window stays small per task.  Output
    is clustered by repository and sorted by ``seq`` inside each partition,
    as series files are written.
    """
    daily = traffic_history(spark, root)
    seq = F.row_number().over(Window.partitionBy("repo").orderBy("time")).cast("long")
    return (
        daily.withColumn("seq", seq)
        .select("repo", "time", "seq", "views_total", "views_unique", "clones_total", "clones_unique")
        .sortWithinPartitions("repo", "seq")
    )


def range_profile(spark: SparkSession, root: str, threshold: int = 100) -> DataFrame:
    """Per repository and metric: range, padded maximum and axis scale."""
    return sm.range_profile(traffic_history(spark, root), threshold).select(
        "repo", "metric", "min_value", "max_value", "padded_max", "scale"
    )


def format_times(spark: SparkSession, root: str) -> DataFrame:
    """Each fragment snapshot time rendered in date, stamp, minute and CSV forms."""
    t = Tables(prepare(spark), root)
    snaps = t.traffic_fragments.select("repo", "snapshot_time").distinct()
    return snaps.select("repo", "snapshot_time", *[c.alias(n) for n, c in format_forms("snapshot_time").items()])


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-repository ingest figures of the fragment table.

    Per-snapshot figures are aggregated first (one row per snapshot), then
    rolled up per repository next to the day count.
    """
    t = Tables(prepare(spark), root)
    frags = t.traffic_fragments
    per_snapshot = frags.groupBy("repo", "snapshot_time").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed")
    )
    late = F.unix_micros("first_landed") - F.unix_micros("snapshot_time") > F.lit(MICROS_PER_DAY)
    snaps = per_snapshot.groupBy("repo").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.sum("rows").cast("long").alias("rows_in"),
        F.max("snapshot_time").alias("newest_snapshot"),
        F.max("last_landed").alias("last_landed"),
        F.count_if(late).alias("late_snapshots"),
    )
    days = frags.select("repo", "time").distinct().groupBy("repo").agg(F.count(F.lit(1)).alias("days_out"))
    return snaps.join(days, "repo", "left").select(
        "repo", "snapshots", "rows_in", "newest_snapshot", "last_landed",
        F.coalesce("days_out", F.lit(0)).cast("long").alias("days_out"), "late_snapshots",
    )


def late_snapshot_keys(fragments: DataFrame, hours: int = 24) -> DataFrame:
    """Snapshots whose first row landed more than ``hours`` after they were taken."""
    first = fragments.groupBy("repo", "snapshot_time").agg(F.min("landed_at").alias("first_landed"))
    gap = F.unix_micros("first_landed") - F.unix_micros("snapshot_time")
    return first.where(gap > F.lit(hours * 3_600_000_000)).select("repo", "snapshot_time")


def late_landing_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Daily values that late-landing snapshots raised: what a watermark would lose."""
    t = Tables(prepare(spark), root)
    frags = t.traffic_fragments
    on_time = frags.join(late_snapshot_keys(frags), ["repo", "snapshot_time"], "left_anti")
    with_late = history_from(frags, t.prior_traffic)
    without_late = history_from(on_time, t.prior_traffic)
    return rc.diff_tables(without_late, with_late, "without_late", "with_late").select(
        "repo", "time", "metric", "without_late", "with_late"
    )


LANDING_CUTS = ("2023-01-01", "2024-01-01", "2025-01-01")


def fold_in_batches(
    spark: SparkSession,
    fragments: DataFrame,
    prior: DataFrame,
    store: str,
    cuts: tuple[str, ...] = LANDING_CUTS,
) -> DataFrame:
    """Fold fragments into the aggregate batch by batch of ``landed_at``.

    Each batch is merged by the traffic_history rule into the stored
    aggregate and published as a new version; the next batch starts from
    what was stored, exactly as a daily run does.
    """
    sinks.publish(prior.select(*TRAFFIC_COLS), store, replaces=False, note="initial")
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("landed_at") >= F.to_timestamp(F.lit(lo)))
        if hi is not None:
            cond = cond & (F.col("landed_at") < F.to_timestamp(F.lit(hi)))
        previous = sinks.read_latest(spark, store)
        merged = history_from(fragments.where(cond), previous)
        sinks.publish(merged, store, replaces=True, note=f"landed {lo} .. {hi}")
    return sinks.read_latest(spark, store)


def incremental_equals_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Cells where folding landing batches differs from one full rebuild (none expected)."""
    t = Tables(prepare(spark), root)
    store = run_folder(spark, "incremental_equals_rebuild") + "/traffic"
    incremental = fold_in_batches(spark, t.traffic_fragments, t.prior_traffic, store)
    rebuild = history_from(t.traffic_fragments, t.prior_traffic)
    return rc.diff_tables(incremental, rebuild, "incremental", "rebuild").select(
        "repo", "time", "metric", "incremental", "rebuild"
    )


def publish_series(spark: SparkSession, root: str, store: str | None = None, previous_named: bool = False) -> DataFrame:
    """Publish traffic_history as a new version and return what a reader loads."""
    store = store or run_folder(spark, "publish_series") + "/traffic"
    sinks.publish(traffic_history(spark, root), store, replaces=previous_named, note="traffic_history")
    return sinks.read_latest(spark, store).select(*TRAFFIC_COLS)


def compact(
    spark: SparkSession,
    fragments: DataFrame,
    store: str,
    manifest: str,
    staging: str,
    retire=None,
) -> DataFrame:
    """Fold pending fragments into the stored aggregate and record what was consumed.

    Pending means not yet in the manifest.  Bad snapshots (holding a day
    after their snapshot time) stay pending.  Order of writes: the consumed
    list is staged, the merged aggregate is published as a new version, and
    only then is the manifest appended; a crash in between leaves the
    snapshots pending, and replaying them is harmless because the merge is a
    maximum.  ``retire`` - a callable taking the consumed list - runs last
    and only when given; nothing is deleted otherwise.
    """
    pending = fragments
    consumed_before = sinks.stored(spark, manifest)
    if consumed_before is not None:
        pending = fragments.join(
            consumed_before.select("repo", "snapshot_time"), ["repo", "snapshot_time"], "left_anti"
        )
    extent = rc.snapshot_extent(pending).where(~F.coalesce(F.col("max_time") > F.col("snapshot_time"), F.lit(False)))
    extent.select("repo", "snapshot_time", "rows", "days", "max_time").write.mode("errorifexists").parquet(staging)
    consumed = spark.read.parquet(staging)
    if consumed.isEmpty():
        return consumed
    previous = sinks.read_latest(spark, store)
    consumed_keys = consumed.select("repo", "snapshot_time")
    good = pending.join(consumed_keys, ["repo", "snapshot_time"], "left_semi")
    merged = rc.merge_aggregate(previous, good).select(*TRAFFIC_COLS)
    sinks.publish(merged, store, replaces=previous is not None, note="compaction")
    consumed.write.mode("append").parquet(manifest)
    if retire is not None:
        retire(consumed)
    return consumed


def compact_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Compact all landed fragments into the stored aggregate; returns the manifest rows."""
    t = Tables(prepare(spark), root)
    run = run_folder(spark, "compact_fragments")
    sinks.publish(t.prior_traffic.select(*TRAFFIC_COLS), f"{run}/traffic", replaces=False, note="stored aggregate")
    return compact(spark, t.traffic_fragments, f"{run}/traffic", f"{run}/manifest", f"{run}/staging-1")
