"""Star and fork growth jobs: daily curves, display series, change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.functions.jsonseries import series_json as to_series_json
from snapseries.functions.timecols import whole_second
from snapseries.operators import counters as ct
from snapseries.session import prepare, run_folder
from snapseries.sources import sinks
from snapseries.sources.tables import Tables

STAR_GATE = 50
FORK_GATE = 80


def spliced_stars(t: Tables) -> DataFrame:
    """The star series before any grouping: (repo, time, value)."""
    return ct.star_series(t.star_events, t.stored_star_daily, t.star_samples)


def star_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily star growth beyond the 40,000-event cap (maximum per UTC day)."""
    t = Tables(prepare(spark), root)
    return ct.resample_daily(spliced_stars(t), "value", "stars_cumulative")


def star_history_thinned(spark: SparkSession, root: str) -> DataFrame:
    """The spliced star series for display, thinned above 50 points."""
    t = Tables(prepare(spark), root)
    thinned = ct.downsample_bounded(spliced_stars(t), "value", STAR_GATE)
    return thinned.select("repo", "time", F.col("value").alias("stars_cumulative"))


def bin_width(spark: SparkSession, root: str) -> DataFrame:
    """Per repository: extent of the spliced star series and its bin width in hours."""
    t = Tables(prepare(spark), root)
    return ct.series_extent(spliced_stars(t)).select("repo", "lo", "hi", "points", "width_hours")


def fork_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily fork growth: running fork count at the end of each day with forks."""
    t = Tables(prepare(spark), root)
    return ct.daily_running_count(ct.distinct_forks(t.fork_events), "created_at", "forks_cumulative")


def fork_history_thinned(spark: SparkSession, root: str) -> DataFrame:
    """One point per fork, thinned to about 100 end-anchored bins above 80 forks."""
    t = Tables(prepare(spark), root)
    forks = ct.distinct_forks(t.fork_events)
    return ct.thinned_running_count(forks, "created_at", "fork_id", "forks_cumulative", FORK_GATE).select(
        "repo", "time", "forks_cumulative"
    )


def star_span(t: Tables) -> DataFrame:
    """Per repository: first and last time of :func:`star_history_thinned`."""
    return ct.thinned_span(ct.series_extent(spliced_stars(t)), STAR_GATE)


def fork_span(t: Tables) -> DataFrame:
    """Per repository: first and last time of :func:`fork_history_thinned`."""
    forks = ct.distinct_forks(t.fork_events).where(F.col("repo").isNotNull())
    return ct.thinned_span(ct.series_extent(forks.withColumnRenamed("created_at", "time")), FORK_GATE)


def cumulative_events(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct star numbered per repository by starred_at, then user_id."""
    t = Tables(prepare(spark), root)
    return ct.cumulative_events(ct.distinct_stars(t.star_events), "starred_at", "user_id", "n").select(
        "repo", "user_id", "starred_at", "n"
    )


def refresh_star_counts(spark: SparkSession, root: str) -> DataFrame:
    """Change-only log of sampled star totals."""
    t = Tables(prepare(spark), root)
    return ct.change_only_log(t.star_samples).select("repo", "sampled_at", "stargazers_count")


def append_change_log(spark: SparkSession, samples: DataFrame, store: str) -> DataFrame:
    """Add new samples to a stored change log and return the log.

    All samples are kept in ``<store>/samples``, since a late one can turn a
    sample that repeated the one before it into a change.
    """
    samples.select("repo", "sampled_at", "stargazers_count").distinct().write.mode("append").parquet(f"{store}/samples")
    log = ct.change_only_log(spark.read.parquet(f"{store}/samples"))
    sinks.publish(log, f"{store}/log", replaces=True, note="change log")
    return sinks.read_latest(spark, f"{store}/log")


def latest_sample(spark: SparkSession, root: str) -> DataFrame:
    """Last sampled star total and its time per repository."""
    t = Tables(prepare(spark), root)
    return ct.latest_sample(t.star_samples)


def stale_histories(spark: SparkSession, root: str) -> DataFrame:
    """Repositories whose raw star history must be reloaded, with the reason."""
    t = Tables(prepare(spark), root)
    return ct.stale_histories(t.star_samples, t.star_events)


def normalize_time(spark: SparkSession, root: str) -> DataFrame:
    """Sampled star totals with times cut to whole seconds; repeats kept."""
    t = Tables(prepare(spark), root)
    return t.star_samples.select("repo", whole_second("sampled_at").alias("sampled_at"), "stargazers_count")


def downsample_adaptive(spark: SparkSession, root: str) -> DataFrame:
    """Sampled star totals thinned to about 100 bins for repositories with over 50 samples."""
    t = Tables(prepare(spark), root)
    samples = ct.normalized_samples(t.star_samples).withColumnRenamed("sampled_at", "time")
    return ct.downsample_bounded(samples, "stargazers_count", STAR_GATE).select(
        "repo", "time", "stargazers_count"
    )


def series_json(spark: SparkSession, root: str) -> DataFrame:
    """One JSON array per repository of its thinned fork series."""
    thinned = fork_history_thinned(spark, root)
    return to_series_json(
        thinned,
        ["repo"],
        {"time": F.col("time"), "forks_cumulative": F.col("forks_cumulative")},
        [F.col("time"), F.col("forks_cumulative")],
    )


def growth_series_json(spark: SparkSession, root: str) -> DataFrame:
    """Thinned star and fork growth as one JSON array per repository and counter."""
    stars = star_history_thinned(spark, root).select(
        "repo", F.lit("stars").alias("counter"), "time", F.col("stars_cumulative").alias("value")
    )
    forks = fork_history_thinned(spark, root).select(
        "repo", F.lit("forks").alias("counter"), "time", F.col("forks_cumulative").alias("value")
    )
    both = stars.unionByName(forks)
    return to_series_json(
        both,
        ["repo", "counter"],
        {"time": F.col("time"), "value": F.col("value")},
        [F.col("time"), F.col("value")],
    ).select("repo", "counter", "json")


def publish_star_daily(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the daily star table as a new complete version and return it."""
    store = store or run_folder(spark, "star_history") + "/stars"
    previous = sinks.latest_version(spark, store)
    sinks.publish(star_history(spark, root), store, replaces=previous is not None, note="star_history")
    return sinks.read_latest(spark, store)


def publish_fork_daily(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish the daily fork table as a new complete version and return it."""
    store = store or run_folder(spark, "fork_history") + "/forks"
    previous = sinks.latest_version(spark, store)
    sinks.publish(fork_history(spark, root), store, replaces=previous is not None, note="fork_history")
    return sinks.read_latest(spark, store)
