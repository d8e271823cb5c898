"""Fleet report jobs: availability, name checks, quality counts and the summary row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.operators import leaders as ld
from snapseries.operators import quality as qa
from snapseries.operators import reconcile as rc
from snapseries.operators import summary as sm
from snapseries.plans import growth, toplists, traffic
from snapseries.session import prepare
from snapseries.sources import payloads as pl
from snapseries.sources import snapshot_files as sf
from snapseries.sources.tables import METRICS, Tables


def _inputs(t: Tables) -> dict[str, DataFrame]:
    """Every input table that names a repository, keyed by its report name."""
    top = t.top_snapshots
    return {
        "fragments": t.traffic_fragments,
        "prior": t.prior_traffic,
        "referrers": top.where(F.col("entity_type") == "referrer"),
        "paths": top.where(F.col("entity_type") == "path"),
        "stars": t.star_events,
        "stored_stars": t.stored_star_daily,
        "samples": t.star_samples,
        "forks": t.fork_events,
    }


def _catalog(t: Tables) -> DataFrame:
    return t.repos.select(F.col("full_name").alias("repo")).where(F.col("repo").isNotNull()).distinct()


def data_availability(spark: SparkSession, root: str) -> DataFrame:
    """Which inputs each repository has; missing traffic is an error, the rest optional."""
    t = Tables(prepare(spark), root)
    inputs = _inputs(t)
    counts = qa.row_counts({k: v.select("repo") for k, v in inputs.items()})
    catalog = _catalog(t).withColumn("in_catalog", F.lit(True))
    joined = counts.join(catalog, "repo", "full")
    filled = {k: F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in inputs}
    return joined.select(
        "repo",
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
        *filled.values(),
    ).withColumn(
        "status", F.when((F.col("fragments") == 0) & (F.col("prior") == 0), F.lit("error")).otherwise(F.lit("ok"))
    )


def with_repo_key(spark: SparkSession, root: str) -> DataFrame:
    """Every repository string used anywhere, validated and split into owner and name."""
    t = Tables(prepare(spark), root)
    named = {
        "catalog": _catalog(t),
        "fragments": t.traffic_fragments,
        "prior": t.prior_traffic,
        "top": t.top_snapshots,
        "stars": t.star_events,
        "forks": t.fork_events,
        "samples": t.star_samples,
        "stored": t.stored_star_daily,
        "payloads": t.api_payloads,
    }
    names = qa.repo_names(named)
    catalog = _catalog(t).withColumn("in_catalog", F.lit(True))
    checked = names.join(catalog, "repo", "left")
    parts = qa.validate_repo(F.col("repo"))
    return checked.select(
        "repo", parts["valid"].alias("valid"), parts["owner"].alias("owner"), parts["name"].alias("name"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
    )


def traffic_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per repository, the count of every traffic input defect the daily run checks."""
    t = Tables(prepare(spark), root)
    frags = t.traffic_fragments
    files = t.snapshot_files.withColumn("repo", sf.repo_of())
    payloads = t.api_payloads
    violations = sf.schema_violations(files.select("path", "body")).join(files.select("path", "repo"), "path")
    checks = {
        "bad_files": violations.select("repo"),
        "future_snapshots": rc.future_snapshots(frags).select("repo"),
        "mismatched_days": pl.coverage_mismatch(payloads).select("repo"),
        "bad_payloads": pl.bad_payloads(payloads).select("repo"),
    }
    counts = qa.row_counts(checks)
    repeated = qa.repeated_rows(frags)
    repos = qa.repo_names({"f": frags, "s": files, "p": payloads})
    out = repos.join(counts, "repo", "left").join(repeated, "repo", "left")
    return out.select(
        "repo",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in [*checks, "repeated_rows"]],
    )


def _growth_spans(t: Tables) -> DataFrame:
    """First and last time of the thinned star and fork series: (repo, first, last), a row per series."""
    return growth.star_span(t).unionByName(growth.fork_span(t))


def time_extent(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest date over traffic, thinned star and thinned fork series.

    The thinned series' ends come from their per-repository extents, so
    no point is thinned just to be thrown away.
    """
    t = Tables(prepare(spark), root)
    return sm.time_extent_of(
        {
            "traffic": sm.extent(traffic.traffic_history(spark, root)),
            "stars": growth.star_span(t),
            "forks": growth.fork_span(t),
        }
    ).select("repo", "first_date", "last_date", "series")


def starts_before_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Whether star or fork history starts strictly before traffic history."""
    t = Tables(prepare(spark), root)
    growth_starts = _growth_spans(t).select("repo", F.col("first").alias("time"))
    return sm.starts_before(growth_starts, traffic.traffic_history(spark, root).select("repo", "time"))


def repo_summary(spark: SparkSession, root: str) -> DataFrame:
    """One report row per repository: totals, date ranges, flag and both leader lists.

    Repositories without traffic are still reported, with ``has_traffic``
    false, so a missing feed is flagged rather than hidden.
    """
    t = Tables(prepare(spark), root)
    keys = qa.repo_names({"catalog": _catalog(t), **{k: v.select("repo") for k, v in _inputs(t).items()}})
    daily = traffic.traffic_history(spark, root)
    totals = sm.traffic_totals(daily).drop("days")
    traffic_span = daily.groupBy("repo").agg(F.min("time").alias("_t_first"), F.max("time").alias("_t_last"))
    growth_span = _growth_spans(t).groupBy("repo").agg(
        F.min("first").alias("_g_first"), F.max("last").alias("_g_last")
    )
    ranks = toplists.leader_tables(t.top_snapshots).ranks
    labels = ld.ranked_label(ranks).groupBy("repo").agg(
        F.max(F.when(F.col("entity_type") == "referrer", F.col("label"))).alias("referrer_label"),
        F.max(F.when(F.col("entity_type") == "path", F.col("label"))).alias("path_label"),
    )
    joined = (
        keys.join(totals, "repo", "left")
        .join(traffic_span, "repo", "left")
        .join(growth_span, "repo", "left")
        .join(labels, "repo", "left")
    )
    return joined.select(
        "repo",
        F.col("_t_first").isNotNull().alias("has_traffic"),
        *METRICS,
        F.to_date("_t_first").alias("traffic_first"),
        F.to_date("_t_last").alias("traffic_last"),
        F.to_date("_g_first").alias("growth_first"),
        F.to_date("_g_last").alias("growth_last"),
        (F.col("_g_first") < F.col("_t_first")).alias("starts_before_traffic"),
        "referrer_label",
        "path_label",
    )
