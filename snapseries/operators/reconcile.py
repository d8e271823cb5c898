"""Reconcile overlapping traffic snapshots into one true count per day.

Each snapshot reports its own day and the 14 before it, and both edge days
are undercounted.  The true value of a day is therefore the **maximum** of
each metric over every snapshot that saw it, per column independently - one
output row may mix snapshots, and "newest wins" is wrong.  Taking a maximum
is idempotent, commutative and associative, so repeated rows, snapshots
delivered twice, late landings and any batching of the input give the same
table.

Plans: every aggregate here is a hash aggregate with a map-side partial
step, keyed by ``(repo, time)`` or ``(repo, snapshot_time)``, so a hot
repository is spread over its many days rather than landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapseries.sources.tables import METRICS

KEYS = ("repo",)


def zero_fill(df: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Missing fragment cells mean zero; all metrics become ``long``."""
    return df.withColumns({m: F.coalesce(F.col(m).cast("long"), F.lit(0).cast("long")) for m in metrics})


def snapshot_extent(fragments: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per snapshot: rows as read, distinct days and newest day.

    A snapshot has few days, so they are gathered as a set; counting them as
    distinct rows would group all fragments once more.
    """
    return fragments.groupBy(*keys, "snapshot_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set("time")).cast("long").alias("days"),
        F.max("time").alias("max_time"),
    )


def future_snapshots(fragments: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Snapshots whose newest day lies strictly after the snapshot time.

    A clock error on the collecting machine produces these; their rows are
    quarantined rather than merged.  Columns: keys, snapshot_time, max_time, rows.
    """
    return (
        fragments.groupBy(*keys, "snapshot_time")
        .agg(F.max("time").alias("max_time"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("max_time") > F.col("snapshot_time"))
    )


def good_fragments(fragments: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fragment rows of snapshots that hold no day after their snapshot time.

    The list of bad snapshots is tiny next to the fragments, so adaptive
    execution turns the anti join into a broadcast once it has measured it.
    """
    bad = future_snapshots(fragments, keys).select(*keys, "snapshot_time")
    return fragments.join(bad, [*keys, "snapshot_time"], "left_anti")


def reconcile_fragments(
    fragments: DataFrame, metrics: Sequence[str] = METRICS, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Per (keys, time): each metric's maximum over all rows, nulls counted as 0."""
    return (
        zero_fill(fragments, metrics)
        .groupBy(*keys, "time")
        .agg(*[F.max(m).alias(m) for m in metrics])
    )


def merge_aggregate(
    previous: DataFrame | None,
    fragments: DataFrame | None,
    metrics: Sequence[str] = METRICS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Fold good fragment rows into a previously stored daily aggregate.

    Either side may be absent.  The stored aggregate is taken as given (it is
    not zero-filled); fragment cells are.  Days in neither input stay absent.
    """
    cols = [*keys, "time", *metrics]
    parts = []
    if previous is not None:
        parts.append(previous.select(*cols))
    if fragments is not None:
        parts.append(zero_fill(fragments, metrics).select(*cols))
    if not parts:
        raise ValueError("merge_aggregate needs a previous aggregate or fragments")
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return merged.groupBy(*keys, "time").agg(*[F.max(m).alias(m) for m in metrics])


def traffic_history(
    fragments: DataFrame | None,
    previous: DataFrame | None,
    metrics: Sequence[str] = METRICS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """True daily views and clones: good fragments merged with the stored aggregate."""
    good = good_fragments(fragments, keys) if fragments is not None else None
    return merge_aggregate(previous, good, metrics, keys).select(*keys, "time", *metrics)


def align_views_clones(clones: DataFrame, views: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Full outer join of the clones and views feeds of a snapshot on the day.

    A day reported by one feed only keeps nulls on the other side.
    """
    on = [*keys, "snapshot_time", "time"]
    return clones.join(views, on, "full").select(
        *on, "clones_total", "clones_unique", "views_total", "views_unique"
    )


def select_metric_family(traffic: DataFrame, family: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Project daily traffic onto one metric pair as ``total`` and ``unique``."""
    if family not in ("views", "clones"):
        raise ValueError("family must be 'views' or 'clones'")
    return traffic.select(
        *keys, "time", F.col(f"{family}_total").alias("total"), F.col(f"{family}_unique").alias("unique")
    )


def diff_tables(
    left: DataFrame,
    right: DataFrame,
    left_name: str,
    right_name: str,
    metrics: Sequence[str] = METRICS,
    keys: Sequence[str] = ("repo", "time"),
) -> DataFrame:
    """Per (keys, metric): rows where two daily tables differ or one lacks the row.

    Both sides are unpivoted to one value per metric and full-joined on the
    key; only differing cells survive, with null for a missing side.
    """

    def long_form(df: DataFrame, name: str) -> DataFrame:
        return df.unpivot(list(keys), list(metrics), "metric", name)

    joined = long_form(left, left_name).join(long_form(right, right_name), [*keys, "metric"], "full")
    return joined.where(~F.col(left_name).eqNullSafe(F.col(right_name))).select(
        *keys, "metric", left_name, right_name
    )
