"""Trend jobs over the reconciled series: weekly rollups, trailing windows, monthly gains.

These summarise the daily tables the other jobs build; each works on one
row per repository and day (or month), so windows partitioned by
repository stay bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapseries.functions.timecols import MICROS_PER_DAY
from snapseries.operators import counters as ct
from snapseries.plans import growth, traffic
from snapseries.session import prepare
from snapseries.sources.tables import METRICS, Tables

TRAILING_DAYS = 14


def traffic_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sums of the true daily traffic per repository (weeks start Monday, UTC).

    ``days`` counts the days of the week with data; missing days add nothing.
    """
    daily = traffic.traffic_history(spark, root)
    week = F.date_trunc("week", "time")
    return daily.groupBy("repo", week.alias("week")).agg(
        *[F.sum(m).cast("long").alias(m) for m in METRICS], F.count(F.lit(1)).alias("days")
    )


def traffic_trailing(spark: SparkSession, root: str, days: int = TRAILING_DAYS) -> DataFrame:
    """Trailing ``days``-day sums of daily views and clones, as the API reports them.

    For each repository and day with data: the sum over that day and the
    ``days - 1`` days before it.  Comparing with a snapshot's own 14-day
    totals shows how complete the reconstructed history is.  A range frame
    over day numbers counts calendar days, so gaps shorten the sum rather
    than reaching back further.
    """
    daily = traffic.traffic_history(spark, root).withColumn(
        "_day", (F.unix_micros("time") / F.lit(MICROS_PER_DAY)).cast("long")
    )
    w = Window.partitionBy("repo").orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "repo",
        "time",
        *[F.sum(m).over(w).cast("long").alias(f"{m}_{days}d") for m in METRICS],
    )


def star_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Stars per repository and UTC month: the month's highest daily total and the gain.

    ``gained`` is that total minus the previous month with data (null for
    the first month); falls in sampled totals show as negative gains.
    """
    daily = growth.star_history(spark, root)
    monthly = daily.groupBy("repo", F.date_trunc("month", "time").alias("month")).agg(
        F.max("stars_cumulative").alias("stars")
    )
    prev = F.lag("stars").over(Window.partitionBy("repo").orderBy("month"))
    return monthly.select("repo", "month", "stars", (F.col("stars") - prev).alias("gained"))


def fork_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Forks per repository and UTC month with forks: the total at month end and the gain.

    ``forks`` is the running count of distinct forks at the end of the
    month, the highest daily fork total of that month; ``gained`` is the
    difference to the previous month with forks (null for the first).
    Forks are counted per month with a partial aggregate and summed over
    the months of each repository, so no step numbers single forks.
    """
    t = Tables(prepare(spark), root)
    forks = ct.distinct_forks(t.fork_events).where(F.col("created_at").isNotNull())
    per_month = forks.groupBy("repo", F.date_trunc("month", "created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("_new")
    )
    w = Window.partitionBy("repo").orderBy("month")
    total = F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    gained = F.when(F.row_number().over(w) > 1, F.col("_new"))
    return per_month.select("repo", "month", total.alias("forks"), gained.cast("long").alias("gained"))
