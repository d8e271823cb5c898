"""Counter histories: running counts from event lists, spliced with samples.

The upstream API lists at most the oldest 40,000 stars of a repository, so a
star curve is the numbered event list up to that cap, continued by sampled
totals taken after the last listed star.  Forks have no cap.

Running counts over raw events use the two-level numbering of
:mod:`snapseries.operators.ordering`, so a hot repository is numbered day
by day in parallel rather than in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapseries.functions.timecols import (
    MICROS_PER_HOUR,
    bin_width_hours,
    end_anchored_label,
    utc_midnight,
    whole_second,
)
from snapseries.operators.ordering import number_in_order, previous_value

KEYS = ("repo",)
STAR_CAP = 40_000


def distinct_stars(star_events: DataFrame) -> DataFrame:
    """One row per star: rows equal in (repo, user_id, starred_at) are one star."""
    return star_events.select("repo", "user_id", "starred_at").distinct()


def cumulative_events(
    events: DataFrame,
    time_col: str,
    tiebreak: str,
    out_col: str,
    keys: Sequence[str] = KEYS,
    upto: int | None = None,
) -> DataFrame:
    """Running count per key in (time, tie-breaker) order; equal times get different counts.

    With ``upto``, only the first ``upto`` events of each key are returned.
    """
    return number_in_order(events, keys, [time_col, tiebreak], out_col, upto=upto)


def distinct_forks(fork_events: DataFrame) -> DataFrame:
    """One row per fork id (its earliest reported creation time)."""
    return fork_events.groupBy("repo", "fork_id").agg(F.min("created_at").alias("created_at"))


def fork_points(fork_events: DataFrame) -> DataFrame:
    """One point per fork: (repo, time, forks_cumulative) numbered by created_at, fork_id."""
    numbered = cumulative_events(distinct_forks(fork_events), "created_at", "fork_id", "forks_cumulative")
    return numbered.select("repo", F.col("created_at").alias("time"), "forks_cumulative")


def daily_running_count(events: DataFrame, time_col: str, out_col: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key and UTC day with events: the running count at the end of that day.

    This equals the greatest per-event running count of the day, but needs
    only day counts and a running sum over one row per key and day.
    """
    per_day = events.groupBy(*keys, utc_midnight(time_col).alias("time")).agg(F.count(F.lit(1)).alias("_n"))
    running = F.sum("_n").over(
        Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_day.select(*keys, "time", running.cast("long").alias(out_col))


def thinned_running_count(
    events: DataFrame,
    time_col: str,
    tiebreak: str,
    out_col: str,
    above: int,
    points: int = 100,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Running-count series per key, thinned like :func:`downsample_adaptive`.

    Keys with at most ``above`` events keep one point per event (numbered by
    time, then ``tiebreak``; at most ``above`` rows per key, so one window
    suffices).  For longer keys the maximum running count of a bin
    ``(label - w, label]`` is the number of events up to ``label``, so each
    bin needs only its event count and a running sum over the key's bins
    (about ``points`` to ``2 * points`` of them) - no per-event numbering.
    Columns: keys, time, ``out_col``.
    """
    ext = (
        events.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
        .withColumn("_w", bin_width_hours("_lo", "_hi", points) * F.lit(MICROS_PER_HOUR))
    )
    tagged = events.join(ext, list(keys), "inner")
    short = tagged.where(F.col("_n") <= above).select(
        *keys,
        F.col(time_col).alias("time"),
        F.row_number().over(Window.partitionBy(*keys).orderBy(time_col, tiebreak)).cast("long").alias(out_col),
    )
    per_bin = (
        tagged.where(F.col("_n") > above)
        .groupBy(*keys, end_anchored_label(time_col, "_hi", F.col("_w")).alias("time"))
        .agg(F.count(F.lit(1)).alias("_in_bin"))
    )
    running = F.sum("_in_bin").over(
        Window.partitionBy(*keys).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    )
    return short.unionByName(per_bin.select(*keys, "time", running.cast("long").alias(out_col)))


def normalized_samples(samples: DataFrame) -> DataFrame:
    """Sampled totals cut to whole seconds, exact repeats once."""
    return samples.select(
        "repo", whole_second("sampled_at").alias("sampled_at"), "stargazers_count"
    ).distinct()


def star_series(
    star_events: DataFrame,
    stored_daily: DataFrame,
    samples: DataFrame,
    cap: int = STAR_CAP,
) -> DataFrame:
    """The spliced star series per repository: (repo, time, value).

    Base: the oldest ``cap`` distinct stars numbered 1, 2, ... by
    (starred_at, user_id) when the repository has star events; otherwise its
    stored daily curve; otherwise nothing.  Samples strictly after the last
    base time (all of them without a base) continue the series.

    Stars are numbered in two levels (no task holds a whole repository),
    and days that start past the cap are dropped before numbering.
    After the cap a repository has at most ``cap`` event points plus one
    point per stored day and per sample, so the choice of base and the
    cutoff are windows over ``repo``, and the result stays partitioned by
    ``repo`` for the daily and thinning steps that follow.
    """
    numbered = cumulative_events(distinct_stars(star_events), "starred_at", "user_id", "n", upto=cap)
    raw = numbered.select(
        "repo", F.col("starred_at").alias("time"), F.col("n").alias("value"), F.lit(_RAW).alias("_src")
    )
    stored = (
        stored_daily.select("repo", "time", F.col("stars_cumulative").alias("value"))
        .distinct()
        .withColumn("_src", F.lit(_STORED))
    )
    later = normalized_samples(samples).select(
        "repo", F.col("sampled_at").alias("time"), F.col("stargazers_count").alias("value"), F.lit(_SAMPLE).alias("_src")
    )
    w = Window.partitionBy("repo")
    rows = raw.unionByName(stored).unionByName(later)
    with_base = rows.withColumn("_base", F.min(F.when(F.col("_src") != _SAMPLE, F.col("_src"))).over(w))
    with_cutoff = with_base.withColumn(
        "_cutoff", F.max(F.when(F.col("_src") == F.col("_base"), F.col("time"))).over(w)
    )
    keep = (F.col("_src") == F.col("_base")) | (
        (F.col("_src") == _SAMPLE) & (F.col("_cutoff").isNull() | (F.col("time") > F.col("_cutoff")))
    )
    return with_cutoff.where(keep).select("repo", "time", "value")


_RAW, _STORED, _SAMPLE = 0, 1, 2


def resample_daily(series: DataFrame, value: str, out_col: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Daily maximum of a counter, labelled at UTC midnight; empty days absent."""
    return series.groupBy(*keys, utc_midnight("time").alias("time")).agg(F.max(value).alias(out_col))


def series_extent(series: DataFrame, keys: Sequence[str] = KEYS, points: int = 100) -> DataFrame:
    """Per key: lo, hi, number of points and the thinning bin width in hours."""
    return (
        series.groupBy(*keys)
        .agg(F.min("time").alias("lo"), F.max("time").alias("hi"), F.count(F.lit(1)).alias("points"))
        .withColumn("width_hours", bin_width_hours("lo", "hi", points))
    )


def thinned_span(extent: DataFrame, above: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """First and last time of a series after thinning, from its extent alone.

    ``extent`` is :func:`series_extent`'s output.  The newest point labels
    the last bin, so the last time is ``hi``; the first is the label of
    ``lo`` when the series has more than ``above`` points, else ``lo``.
    Reports that only need where a displayed series starts and ends use
    this instead of thinning every point.
    """
    label = end_anchored_label("lo", "hi", F.col("width_hours") * F.lit(MICROS_PER_HOUR))
    first = F.when(F.col("points") > above, label).otherwise(F.col("lo"))
    return extent.select(*keys, first.alias("first"), F.col("hi").alias("last"))


def downsample_adaptive(
    series: DataFrame,
    value: str,
    above: int,
    points: int = 100,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Thin series longer than ``above`` rows to about ``points`` end-anchored bins.

    A bin is ``(label - w, label]`` with ``label = hi - floor((hi - t) / w) * w``
    and ``w`` from :func:`series_extent`; each holds the maximum value.
    Empty bins are absent.  Shorter series pass through untouched, equal
    times included.  The per-key extent is joined back; adaptive execution
    splits a skewed key's partition of that join.
    """
    ext = series_extent(series, keys, points)
    tagged = series.join(ext.select(*keys, "hi", "points", "width_hours"), list(keys), "inner")
    short = tagged.where(F.col("points") <= above).select(*keys, "time", value)
    label = end_anchored_label("time", "hi", F.col("width_hours") * F.lit(MICROS_PER_HOUR))
    thinned = (
        tagged.where(F.col("points") > above)
        .groupBy(*keys, label.alias("time"))
        .agg(F.max(value).alias(value))
    )
    return short.unionByName(thinned)


def downsample_bounded(
    series: DataFrame,
    value: str,
    above: int,
    points: int = 100,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """:func:`downsample_adaptive` for series whose length per key is bounded.

    Star series are capped at 40,000 events plus one point per day, and
    sampled totals arrive about once a day, so the per-key extent is taken
    with windows on the key's partition instead of an aggregate joined back.
    """
    w = Window.partitionBy(*keys)
    s = (
        series.withColumn("_points", F.count(F.lit(1)).over(w))
        .withColumn("_lo", F.min("time").over(w))
        .withColumn("_hi", F.max("time").over(w))
    )
    short = s.where(F.col("_points") <= above).select(*keys, "time", value)
    width = bin_width_hours("_lo", "_hi", points) * F.lit(MICROS_PER_HOUR)
    thinned = (
        s.where(F.col("_points") > above)
        .groupBy(*keys, end_anchored_label("time", "_hi", width).alias("time"))
        .agg(F.max(value).alias(value))
    )
    return short.unionByName(thinned)


def change_only_log(samples: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Keep the first sample per key and each whose count differs from the one before.

    Exact repeats count once; samples are ordered by (sampled_at, count).
    Falls are kept like rises.  Applying the rule to its output changes
    nothing.
    """
    distinct = samples.select(*keys, "sampled_at", "stargazers_count").distinct()
    with_prev = previous_value(distinct, keys, ["sampled_at", "stargazers_count"], "stargazers_count", "_prev")
    return with_prev.where(~F.col("_prev").eqNullSafe(F.col("stargazers_count"))).drop("_prev")


def latest_sample(samples: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Last sample per key; on equal times the greater count."""
    last = F.max(F.struct("sampled_at", "stargazers_count")).alias("_last")
    return samples.groupBy(*keys).agg(last).select(*keys, "_last.sampled_at", "_last.stargazers_count")


def stale_histories(samples: DataFrame, star_events: DataFrame, cap: int = STAR_CAP) -> DataFrame:
    """Repositories whose raw star history must be reloaded.

    ``current`` is the latest sampled total and ``held`` the number of
    distinct stars in the event list.  Reload when nothing is held
    (``missing``) or the two differ (``changed``), except that a repository
    above the cap with a held history is never reloaded - the API could not
    list more anyway.
    """
    current = latest_sample(samples).select("repo", F.col("stargazers_count").alias("current"))
    held = distinct_stars(star_events).groupBy("repo").agg(F.count(F.lit(1)).alias("held"))
    joined = current.join(held, "repo", "left")
    reason = (
        F.when(F.col("held").isNull(), F.lit("missing"))
        .when((F.col("current") > cap), F.lit(None).cast("string"))
        .when(F.col("current") != F.col("held"), F.lit("changed"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "repo", "current", "held", "reason"
    )
