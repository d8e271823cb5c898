"""Daily tables for dashboards, lost days, and referrers' daily views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapseries.operators import daily, referrals
from snapseries.plans.traffic import traffic_history
from snapseries.session import prepare, run_folder
from snapseries.sources import sinks
from snapseries.sources.tables import Tables


def repo_daily(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Traffic, stars and forks of each repository side by side per day, over its full history.

    The table is published as a new complete version of ``store``, replacing
    the one before, and read back from there.
    """
    t = Tables(prepare(spark), root)
    store = store or run_folder(spark, "repo_daily") + "/days"
    stars = daily.star_days(t.star_events, t.stored_star_daily, t.star_samples)
    sinks.publish(daily.side_by_side(traffic_history(spark, root), stars, t.fork_events), store, replaces=True)
    return sinks.read_latest(spark, store)


def unseen_days(spark: SparkSession, root: str) -> DataFrame:
    """Spans of days whose traffic is lost, because no snapshot covered them in time."""
    t = Tables(prepare(spark), root)
    return daily.unseen_days(t.traffic_fragments, t.prior_traffic)


def referrer_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Estimated views that each referrer sent per day."""
    return referrals.referrer_daily_views(Tables(prepare(spark), root).top_snapshots)
