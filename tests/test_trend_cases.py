"""Hand-worked cases for the monthly growth and referrer share jobs."""

from __future__ import annotations

import datetime as dt

import pytest

from snapseries.plans import toplists, trends
from tables_support import ts, utc, write_empty_tables, write_table


def fork(repo, fork_id, created):
    return {"fork_id": fork_id, "repo": repo, "owner_login": f"u{fork_id}", "created_at": ts(created)}


def test_fork_months_total_at_month_end_and_gain_over_previous_month(spark, scratch):
    rows = [
        fork("o/a", 1, "2024-01-05"), fork("o/a", 2, "2024-01-31 23:59"),
        # A fork listed twice counts once, at its earliest reported time.
        fork("o/a", 3, "2024-03-01"), fork("o/a", 3, "2024-02-10"),
        fork("o/a", 4, "2024-05-02"), fork("o/a", 5, "2024-05-03"), fork("o/a", 6, "2024-05-31 23:59:59"),
        fork("o/b", 7, "2023-12-31 23:59:59"),
    ]
    write_table(scratch, "fork_events", rows)
    write_empty_tables(scratch)
    got = sorted(
        (r["repo"], utc(r["month"]), r["forks"], r["gained"]) for r in trends.fork_growth_monthly(spark, scratch).collect()
    )
    assert got == [
        ("o/a", ts("2024-01-01"), 2, None),
        ("o/a", ts("2024-02-01"), 3, 1),
        ("o/a", ts("2024-05-01"), 6, 3),
        ("o/b", ts("2023-12-01"), 1, None),
    ]


def test_fork_months_equal_the_highest_daily_total(spark, sf001):
    from snapseries.plans import growth

    from pyspark.sql import functions as F

    daily = growth.fork_history(spark, sf001)
    want = daily.groupBy("repo", F.date_trunc("month", "time").alias("month")).agg(F.max("forks_cumulative").alias("forks"))
    got = trends.fork_growth_monthly(spark, sf001).select("repo", "month", "forks")
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def top(repo, etype, snap, entity, vu):
    return {"repo": repo, "entity_type": etype, "snapshot_time": ts(snap), "entity": entity,
            "views_total": vu, "views_unique": vu, "landed_at": ts(snap)}


def test_referrer_share_sums_daily_maxima_over_all_listed_referrers(spark, scratch):
    rows = [
        # Two snapshots on one day: the day's maximum counts once.
        top("o/a", "referrer", "2024-01-01 08:00", "search", 4),
        top("o/a", "referrer", "2024-01-01 20:00", "search", 6),
        top("o/a", "referrer", "2024-01-02 20:00", "search", 2),
        top("o/a", "referrer", "2024-01-02 20:00", "news", 10),
    ]
    # Eight more referrers, so the smallest falls outside the seven leaders.
    rows += [top("o/a", "referrer", "2024-01-03 20:00", f"r{k}", k) for k in range(1, 9)]
    rows += [top("o/a", "path", "2024-01-03 20:00", "/o/a", 500)]
    write_table(scratch, "top_snapshots", rows)
    write_empty_tables(scratch)
    out = {r["entity"]: r for r in toplists.referrer_share(spark, scratch).collect()}
    total = 6 + 2 + 10 + sum(range(1, 9))
    assert sorted(out) == ["news", "r4", "r5", "r6", "r7", "r8", "search"]
    assert out["search"]["days"] == 2 and out["search"]["views_unique_sum"] == 8
    assert out["search"]["share"] == pytest.approx(8 / total)
    assert out["news"]["rank"] == 1 and out["news"]["share"] == pytest.approx(10 / total)
    assert "r1" not in out


def test_referrer_share_without_known_counts_is_null(spark, scratch):
    rows = [top("o/a", "referrer", "2024-01-01 08:00", "search", None)]
    write_table(scratch, "top_snapshots", rows)
    write_empty_tables(scratch)
    (r,) = toplists.referrer_share(spark, scratch).collect()
    assert (r["days"], r["views_unique_sum"], r["share"]) == (0, 0, None)
