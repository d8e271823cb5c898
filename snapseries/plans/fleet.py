"""Jobs that compare repositories, follow owners, explain spikes and keep past states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapseries.operators import fleet, spikes, versions
from snapseries.plans.traffic import traffic_history
from snapseries.session import prepare, run_folder
from snapseries.sources.tables import Tables


def owner_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly traffic, stars, forks and distinct stargazers of each owner."""
    t = Tables(prepare(spark), root)
    return fleet.owner_months(traffic_history(spark, root), t.star_events, t.fork_events)


def growth_for_age(spark: SparkSession, root: str) -> DataFrame:
    """Star growth of each repository beside all others of the same age."""
    t = Tables(prepare(spark), root)
    return fleet.growth_for_age(t.repos, t.star_events)


def traffic_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every state that the daily traffic table has had, by landing."""
    t = Tables(prepare(spark), root)
    return versions.traffic_versions(t.traffic_fragments, t.prior_traffic)


def spike_sources(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What was listed right after each traffic spike; spikes that no later list covers are written to ``out``."""
    lists = Tables(prepare(spark), root).top_snapshots
    folder = run_folder(spark, "spikes")
    spikes.find_spikes(traffic_history(spark, root)).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    spikes.unexplained(found, lists).write.parquet(out or f"{folder}/unexplained")
    return spikes.spike_sources(found, lists)
