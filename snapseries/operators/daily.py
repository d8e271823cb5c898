"""Day-by-day pictures of a repository: counters carried forward and days nobody saw.

Everything is first reduced to one row per repository and UTC day.  The
windows over a repository therefore hold as many rows as the calendar has
days, whatever the number of its stars or snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapseries.functions.timecols import utc_midnight, whole_second
from snapseries.operators.counters import distinct_forks, distinct_stars
from snapseries.operators.reconcile import good_fragments, traffic_history
from snapseries.sources.tables import METRICS

#: Days before its own that a snapshot reports.
DAYS_BACK = 14


def by_day() -> WindowSpec:
    """A repository's days in order."""
    return Window.partitionBy("repo").orderBy("day")


def star_days(stars: DataFrame, stored: DataFrame, samples: DataFrame) -> DataFrame:
    """The greatest known star total of each day with news, as (repo, day, stars).

    All distinct stars count.  A repository without any takes its stored
    daily curve.  Sampled totals, cut to whole seconds, continue either from
    its last time on.
    """
    given = distinct_stars(stars).groupBy("repo", utc_midnight("starred_at").alias("day")).agg(
        F.count("*").alias("new"), F.max("starred_at").alias("last")
    )
    kept = stored.join(given.select("repo").distinct(), "repo", "left_anti").groupBy(
        "repo", utc_midnight("time").alias("day")
    ).agg(F.max("stars_cumulative").alias("stars"), F.max("time").alias("last"))
    base = given.select("repo", "day", F.sum("new").over(by_day()).alias("stars"), "last").unionByName(kept)
    ends = base.groupBy("repo").agg(F.max("last").alias("end"))
    sampled = (
        samples.withColumn("time", whole_second("sampled_at")).join(ends, "repo", "left")
        .filter("end is null or time > end")
        .groupBy("repo", utc_midnight("time").alias("day")).agg(F.max("stargazers_count").alias("stars"))
    )
    return base.select("repo", "day", "stars").unionByName(sampled).groupBy("repo", "day").agg(F.max("stars").alias("stars"))


def side_by_side(traffic: DataFrame, stars: DataFrame, forks: DataFrame) -> DataFrame:
    """Traffic, star and fork totals of each day on which any of them has news.

    ``traffic`` has (repo, time, metrics), ``stars`` the rows of
    :func:`star_days`, ``forks`` one row or more per fork.  The last star total is
    carried forward, null before the first; forks count from 0.  Metrics are
    null on a day without traffic rows.
    """
    seen = traffic.groupBy("repo", utc_midnight("time").alias("day")).agg(*[F.max(m).alias(m) for m in METRICS])
    new = distinct_forks(forks).groupBy("repo", utc_midnight("created_at").alias("day")).agg(F.count("*").alias("new_forks"))
    rows = seen.unionByName(stars, allowMissingColumns=True).unionByName(new, allowMissingColumns=True)
    days = rows.groupBy("repo", "day").agg(*[F.max(c).alias(c) for c in (*METRICS, "stars", "new_forks")])
    return days.select(
        "repo", F.col("day").alias("time"), *METRICS,
        F.last("stars", ignorenulls=True).over(by_day()).alias("stars"),
        F.coalesce(F.sum("new_forks").over(by_day()), F.lit(0)).alias("forks"),
    )


def unseen_days(fragments: DataFrame, prior: DataFrame) -> DataFrame:
    """Spans of days that no snapshot covered in time, as (repo, first_day, last_day, days).

    A good snapshot covers its own day and the ``DAYS_BACK`` before; a day
    with a row in the merged daily table is known as well.  Only days
    between a repository's first and last known one can be lost.
    """
    taken = F.to_date(utc_midnight("snapshot_time"))
    covered = good_fragments(fragments).select("repo", F.date_sub(taken, DAYS_BACK).alias("day"), taken.alias("until"))
    known = traffic_history(fragments, prior).select("repo", F.to_date(utc_midnight("time")).alias("day"))
    spans = covered.unionByName(known.withColumn("until", F.col("day"))).groupBy("repo", "day").agg(F.max("until").alias("until"))
    before = F.max("until").over(by_day().rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select("repo", F.date_add(before, 1).alias("first_day"), F.date_sub("day", 1).alias("last_day"))
        .filter("first_day <= last_day")
        .withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("long"))
    )
