"""Worked cases of the daily tables: full star histories, lost days, referrers' views."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from snapseries.operators.referrals import referrer_daily_views, views_by_day
from snapseries.plans import daily
from tables_support import ts, write_empty_tables, write_table

REPO = "o/r"


def test_stars_beyond_forty_thousand_all_count(spark, scratch):
    start = ts("2020-01-01")
    write_table(scratch, "star_events", [
        {"repo": REPO, "user_id": i, "starred_at": start + dt.timedelta(minutes=i)} for i in range(45_000)
    ])
    write_table(scratch, "star_samples", [
        {"repo": REPO, "sampled_at": start + dt.timedelta(minutes=44_000), "stargazers_count": 99_999},
        {"repo": REPO, "sampled_at": ts("2021-01-01 05:00"), "stargazers_count": 44_000},
    ])
    write_table(scratch, "fork_events", [{"repo": REPO, "fork_id": 1, "created_at": ts("2020-12-31 23:59:59")}])
    write_empty_tables(scratch)
    rows = daily.repo_daily(spark, scratch).orderBy("time").collect()
    assert [(str(r.time.date()), r.stars, r.forks) for r in rows[-3:]] == [
        ("2020-02-01", 45_000, 0), ("2020-12-31", 45_000, 1), ("2021-01-01", 44_000, 1)
    ]
    assert [r.stars for r in rows[:2]] == [1440, 2880] and rows[0].views_total is None


@pytest.mark.parametrize("taken, future, lost", [
    (["2024-01-20", "2024-02-03"], [], []),
    (["2024-01-20", "2024-02-04"], [], []),
    (["2024-01-20", "2024-02-05"], [], [("2024-01-21", "2024-01-21", 1)]),
    (["2024-01-20", "2024-02-10", "2024-01-20"], [], [("2024-01-21", "2024-01-26", 6)]),
    (["2024-01-20", "2024-03-01"], ["2024-02-05"], [("2024-01-21", "2024-02-15", 26)]),
    (["2024-01-20"], ["2024-06-01"], []),
])
def test_lost_days(spark, scratch, taken, future, lost):
    rows = [{"repo": REPO, "snapshot_time": ts(day + " 23:00"), "time": ts(day)} for day in taken]
    rows += [{"repo": REPO, "snapshot_time": ts(day), "time": ts(day) + dt.timedelta(days=1)} for day in future]
    write_table(scratch, "traffic_fragments", rows + [{**row, "repo": "o/R", "time": ts("2024-01-20")} for row in rows[:1]])
    write_empty_tables(scratch)
    assert [(r.repo, str(r.first_day), str(r.last_day), r.days) for r in daily.unseen_days(spark, scratch).collect()] == [
        (REPO, *span) for span in lost
    ]


def test_a_stored_day_ends_a_lost_span(spark, scratch):
    write_table(scratch, "traffic_fragments", [
        {"repo": REPO, "snapshot_time": ts(day + " 23:00"), "time": ts(day)} for day in ("2024-01-20", "2024-02-10")
    ])
    write_table(scratch, "prior_traffic", [{"repo": REPO, "time": ts("2024-01-23")}, {"repo": REPO, "time": ts("2024-01-01")}])
    write_empty_tables(scratch)
    rows = daily.unseen_days(spark, scratch).orderBy("first_day").collect()
    assert [(str(r.first_day), r.days) for r in rows] == [("2024-01-02", 4), ("2024-01-21", 2), ("2024-01-24", 3)]


@pytest.mark.parametrize("listed, width, within", [(lambda day: True, 1, 0.06), (lambda day: day % 7 and not 90 < day < 95, 7, 0.12)])
def test_referrer_views_are_recovered_from_their_sums(spark, listed, width, within):
    """Made-up daily views with bursts, seen through 14-day sums.  Where days are not listed, views may move by some days."""
    pick = np.random.default_rng(4)
    views = pick.poisson(3, 196) + np.where(pick.random(196) < 0.1, pick.integers(100, 900, 196), 0)
    start = ts("2024-01-01")
    rows = [
        (REPO, "referrer", start + dt.timedelta(days=day + 1), "Searchly", int(views[day - 13 : day + 1].sum()))
        for day in range(13, 196) if listed(day)
    ]
    schema = "repo string, entity_type string, snapshot_time timestamp, entity string, views_total long"
    lists = spark.createDataFrame(rows * 2 + [(REPO, "path", start, "/x", 5)], schema)
    found = {(r.day - start.date()).days: r for r in referrer_daily_views(lists).collect()}
    assert set(range(196)) <= set(found) and max(r.missed for r in found.values()) < 0.02
    got = np.array([found[day].views for day in range(196)])
    error = np.abs((got - views).reshape(-1, width).sum(axis=1)).sum() / views.sum()
    assert error < within
    assert referrer_daily_views(lists.limit(0)).count() == 0


def test_referrers_solved_together_get_the_days_they_get_alone():
    rng = np.random.default_rng(5)
    owner = np.repeat([0, 1, 2], [1, 30, 9])
    days = np.concatenate([[5000], np.arange(100, 130), rng.choice(3000, 9, replace=False)])
    part, sums = rng.random(len(days)), rng.integers(1, 500, len(days)).astype(float)
    whose, day, views, missed = views_by_day(owner, days, part, sums)
    for k in range(3):
        own = owner == k
        _, day_alone, views_alone, missed_alone = views_by_day(owner[own] - k, days[own], part[own], sums[own])
        assert (day[whose == k] == day_alone).all()
        assert np.allclose(views[whose == k], views_alone) and np.isclose(missed[k], missed_alone[0])
