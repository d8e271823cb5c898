"""Owners and repositories seen against the whole fleet.

Running totals are taken over months or 30-day periods, never over single
stars, so a window holds as many rows as the calendar has periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapseries.functions.timecols import MICROS_PER_DAY
from snapseries.operators.counters import distinct_forks, distinct_stars
from snapseries.sources.tables import METRICS

#: Length of one period of a repository's age.
PERIOD = 30 * MICROS_PER_DAY


def owner_months(traffic: DataFrame, stars: DataFrame, forks: DataFrame) -> DataFrame:
    """Traffic, stars, forks and stargazers per owner and UTC month with any of them.

    The owner is what stands before the first slash of ``repo``.  A person who
    starred several of an owner's repositories counts once, in the month of
    the first star.  Stars without a user count as stars, not as persons;
    rows without a time belong to no month.
    """
    owner = F.substring_index("repo", "/", 1).alias("owner")
    month = lambda time: F.trunc(time, "month").alias("month")
    given = distinct_stars(stars)
    first = given.filter("user_id is not null").groupBy(owner, "user_id").agg(F.min("starred_at").alias("first"))
    parts = [
        traffic.groupBy(owner, month("time")).agg(*[F.sum(m).alias(m) for m in METRICS]),
        given.groupBy(owner, month("starred_at")).agg(F.count("*").alias("stars")),
        distinct_forks(forks).groupBy(owner, month("created_at")).agg(F.count("*").alias("forks")),
        first.groupBy("owner", month("first")).agg(F.count("*").alias("new_stargazers")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = ("stars", "forks", "new_stargazers")
    months = rows.filter("month is not null").groupBy("owner", "month").agg(
        *[F.sum(m).alias(m) for m in METRICS], *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    )
    return months.withColumn("stargazers", F.sum("new_stargazers").over(Window.partitionBy("owner").orderBy("month")))


def growth_for_age(repos: DataFrame, stars: DataFrame) -> DataFrame:
    """Stars of each repository by age in 30-day periods, and the share of others with fewer at that age.

    A repository is followed up to its latest listing of stars, one without
    any up to the latest listing of all.  Those without a name or a time of
    creation have no age.
    """
    born = repos.filter("full_name is not null").groupBy(F.col("full_name").alias("repo")).agg(
        F.unix_micros(F.min("created_at")).alias("born")
    )
    listed = stars.groupBy("repo").agg(F.max("fetched_at").alias("seen"))
    latest = F.lit(listed.agg(F.unix_micros(F.max("seen"))).first()[0]).cast("long")
    ages = F.floor((F.coalesce(F.unix_micros("seen"), latest) - F.col("born")) / F.lit(PERIOD)).cast("int")
    followed = born.join(listed, "repo", "left").select("repo", "born", ages.alias("ages")).filter("ages >= 1")

    age = F.greatest(F.floor((F.unix_micros("starred_at") - F.col("born")) / F.lit(PERIOD)) + 1, F.lit(1)).cast("int")
    new = (
        distinct_stars(stars).filter("starred_at is not null").groupBy("repo", "starred_at").agg(F.count("*").alias("new"))
        .join(followed, "repo").groupBy("repo", age.alias("age")).agg(F.sum("new").alias("new"))
    )
    grid = followed.select("repo", F.explode(F.sequence(F.lit(1), "ages")).alias("age"))
    so_far = F.sum("new").over(Window.partitionBy("repo").orderBy("age"))
    curves = grid.join(new, ["repo", "age"], "left").select("repo", "age", F.coalesce(so_far, F.lit(0)).alias("stars"))

    # Ranked by distinct totals, so an age that all repositories reached is no large window.
    same_age = Window.partitionBy("age")
    totals = curves.groupBy("age", "stars").agg(F.count("*").alias("n")).select(
        "age", "stars", (F.sum("n").over(same_age) - 1).alias("peers"),
        (F.sum("n").over(same_age.orderBy("stars")) - F.col("n")).alias("below"),
    )
    share = F.when(F.col("peers") > 0, F.col("below") / F.col("peers"))
    return curves.join(totals, ["age", "stars"]).select("repo", "age", "stars", "peers", share.alias("share_below"))
