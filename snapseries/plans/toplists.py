"""Top-list jobs: leading referrers and paths as daily series, ranks and labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.functions.jsonseries import series_json as to_series_json
from snapseries.operators import leaders as ld
from snapseries.session import prepare
from snapseries.sources.tables import Tables

SERIES_COLS = ["repo", "rank", "entity", "time", "views_unique", "views_unique_norm"]


@dataclass
class LeaderTables:
    """The intermediate tables of the leader computation for one input."""

    ranked: DataFrame
    ranks: DataFrame
    days: DataFrame


def leader_tables(top: DataFrame, n: int = ld.LEADERS) -> LeaderTables:
    """Ranked daily rows, one rank row per entity, and the days of the ``n`` leaders.

    Paths are shortened by the repository's common prefix first, so
    ``/o/r`` and ``/o/r/`` merge into ``/``.  All three tables share one
    partitioning by ``repo``.
    """
    ranked = ld.ranked(ld.named_daily(top))
    ranks = ranked.groupBy(*ld.KEYS, "entity").agg(F.max("peak").alias("peak"), F.min("rank").alias("rank"))
    return LeaderTables(ranked, ranks, ld.leader_days(ranked, n))


def _top(spark: SparkSession, root: str) -> DataFrame:
    return Tables(prepare(spark), root).top_snapshots


def all_leader_series(top: DataFrame) -> DataFrame:
    """Daily visitor rate of the leaders of both list types, thinned when large."""
    return ld.with_daily_rate(ld.gated_days(leader_tables(top).days))


def leader_series(top: DataFrame, entity_type: str) -> DataFrame:
    """Daily visitor rate of the leaders of one list type, thinned when large.

    Every step is keyed by list type, so filtering the input first gives the
    same rows; the filter reaches the scan, and referrer series compute no
    path prefixes.
    """
    return all_leader_series(top.where(F.col("entity_type") == entity_type)).select(*SERIES_COLS)


def top_referrers(spark: SparkSession, root: str) -> DataFrame:
    """Daily visitor rate of each repository's seven leading referrers."""
    return leader_series(_top(spark, root), "referrer")


def top_paths(spark: SparkSession, root: str) -> DataFrame:
    """Daily visitor rate of each repository's seven leading URL paths, prefix removed."""
    return leader_series(_top(spark, root), "path")


def referrer_share(spark: SparkSession, root: str) -> DataFrame:
    """How much of a repository's listed referral traffic its seven leading referrers bring.

    Per leader (ranked as in :func:`top_referrers`): the days it was listed
    with a value, the sum of its daily unique counts and that sum's share of
    the sum over every referrer the repository ever listed.
    """
    referrers = _top(spark, root).where(F.col("entity_type") == "referrer")
    share = ld.leader_share(leader_tables(referrers).ranked)
    return share.select(
        "repo", "rank", "entity", "days", "views_unique_sum", "share"
    )


def entity_daily_max(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and UTC day: the highest trailing views seen that day (names as given)."""
    return ld.entity_daily_max(_top(spark, root)).select(
        "repo", "entity_type", "entity", "time", "views_total", "views_unique"
    )


def entity_peak(spark: SparkSession, root: str) -> DataFrame:
    """All-time peak of trailing unique views per entity, the ranking score."""
    return ld.entity_peak(_top(spark, root)).select("repo", "entity_type", "entity", "peak", "days")


def distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Every referrer and path ever seen, with first and last sighting."""
    return ld.distinct_entities(_top(spark, root)).select(
        "repo", "entity_type", "entity", "first_seen", "last_seen", "snapshots"
    )


def common_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Longest character-wise prefix of all URL paths ever seen per repository."""
    paths = _top(spark, root).where(F.col("entity_type") == "path").select("repo", "entity").distinct()
    return ld.common_prefix(paths).select("repo", "prefix")


def rank_entities(spark: SparkSession, root: str) -> DataFrame:
    """Referrers and (shortened) paths numbered by all-time peak, ties by name."""
    return leader_tables(_top(spark, root)).ranks.select("repo", "entity_type", "entity", "peak", "rank")


def ranked_label(spark: SparkSession, root: str) -> DataFrame:
    """One text line per repository and list type naming its fifteen leaders."""
    ranks = leader_tables(_top(spark, root)).ranks
    return ld.ranked_label(ranks).select("repo", "entity_type", "label")


def pivot_top(spark: SparkSession, root: str) -> DataFrame:
    """Wide daily leader table, one column per rank 1 to 7."""
    days = leader_tables(_top(spark, root)).days
    return ld.pivot_days(days).select(
        "repo", "entity_type", "time", *[f"rank_{k}" for k in range(1, ld.LEADERS + 1)]
    )


def melt_top(spark: SparkSession, root: str) -> DataFrame:
    """The wide leader table in long form, null cells kept."""
    days = leader_tables(_top(spark, root)).days
    return ld.melt_wide(ld.pivot_days(days)).select("repo", "entity_type", "time", "rank", "entity", "views_unique")


def downsample_last(spark: SparkSession, root: str) -> DataFrame:
    """Every leader grid in end-anchored 5-day bins of last known values."""
    days = leader_tables(_top(spark, root)).days
    return ld.thin_days(days).select("repo", "entity_type", "entity", "time", "views_unique")


def entity_series(
    spark: SparkSession, root: str, entity_type: str = "referrer", entity: str = "Searchly"
) -> DataFrame:
    """All observations of one named entity across repositories (exact match)."""
    top = _top(spark, root)
    return top.where((F.col("entity_type") == entity_type) & (F.col("entity") == entity)).select(
        "repo", F.col("snapshot_time").alias("time"), "views_total", "views_unique"
    )


def top_series_json(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's leader series for referrers and paths as one JSON array each."""
    both = all_leader_series(_top(spark, root))
    return to_series_json(
        both,
        ["repo", "entity_type"],
        {
            "time": F.col("time"),
            "entity": F.col("entity"),
            "views_unique": F.col("views_unique"),
            "views_unique_norm": F.col("views_unique_norm"),
        },
        [F.col("time"), F.col("rank")],
    ).select("repo", "entity_type", "json")
