"""Traffic spikes and the referrers and paths listed around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before a spike that say what is usual, and how many of them must have data.
USUAL_DAYS, LEAST_DAYS = 28, 7
#: A top list sums up this many days before it.
LISTED_DAYS = 14


def find_spikes(traffic: DataFrame, times: float = 5, above: int = 100) -> DataFrame:
    """Days with more than ``times`` the usual visitors and over ``above`` more, as (repo, day, visitors, usual).

    Usual is the median of the days with data among the ``USUAL_DAYS`` before.
    """
    days = traffic.groupBy("repo", F.to_date("time").alias("day")).agg(F.max("views_unique").alias("visitors"))
    days = days.filter("day is not null and visitors is not null")
    before = Window.partitionBy("repo").orderBy(F.unix_date("day")).rangeBetween(-USUAL_DAYS, -1)
    seen = days.withColumn("seen", F.sort_array(F.collect_list("visitors").over(before)))
    n = F.size("seen")
    middle = (F.get("seen", F.floor((n - 1) / 2).cast("int")) + F.get("seen", F.floor(n / 2).cast("int"))) / 2
    usual = seen.filter(n >= LEAST_DAYS).select("repo", "day", "visitors", middle.alias("usual"))
    return usual.filter((F.col("visitors") > times * F.col("usual")) & (F.col("visitors") - F.col("usual") > above))


def lists_around(spikes: DataFrame, lists: DataFrame) -> DataFrame:
    """Per spike and kind of list: when the first list after it and the last one before it were taken.

    Each spike meets the lists by day, so a repository's lists are never all
    compared with all of its spikes.
    """
    taken = lists.select("repo", "entity_type", "snapshot_time", F.to_date("snapshot_time").alias("taken")).distinct()
    near = spikes.withColumn("offset", F.explode(F.sequence(F.lit(-LISTED_DAYS), F.lit(LISTED_DAYS - 1))))
    near = near.filter("offset != 0").withColumn("taken", F.date_add("day", F.col("offset")))
    return near.join(taken, ["repo", "taken"]).groupBy(*spikes.columns, "entity_type").agg(
        F.min(F.when(F.col("offset") > 0, F.col("snapshot_time"))).alias("list_after"),
        F.max(F.when(F.col("offset") < 0, F.col("snapshot_time"))).alias("list_before"),
    )


def spike_sources(spikes: DataFrame, lists: DataFrame) -> DataFrame:
    """Each entity listed right after a spike, with its visitors then and in the last list before.

    ``before`` is null where the entity was not listed: unknown, not zero.
    """
    around = lists_around(spikes, lists).filter("list_after is not null")
    key = ["repo", *[c for c in spikes.columns if c != "repo"], "entity_type"]
    sides = around.select(*key, F.explode(F.array(
        F.struct(F.lit(True).alias("later"), F.col("list_after").alias("snapshot_time")),
        F.struct(F.lit(False).alias("later"), F.col("list_before").alias("snapshot_time")),
    )).alias("side")).select(*key, "side.*")
    value = lambda later: F.max(F.when(F.col("later") == later, F.col("views_unique")))
    listed = sides.join(lists.select("repo", "entity_type", "snapshot_time", "entity", "views_unique"), ["repo", "entity_type", "snapshot_time"])
    return (
        listed.groupBy(*key, "entity").agg(value(False).alias("before"), value(True).alias("after"), F.max("later").alias("later"))
        .filter("later").drop("later")
    )


def unexplained(spikes: DataFrame, lists: DataFrame) -> DataFrame:
    """Spikes that no list of any kind covers afterwards."""
    return spikes.join(lists_around(spikes, lists).filter("list_after is not null"), ["repo", "day"], "left_anti")
