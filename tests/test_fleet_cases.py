"""Worked cases of owners' reports, growth by age, traffic versions and spikes.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapseries.plans import fleet
from snapseries.plans.traffic import history_from, traffic_history
from snapseries.sources.tables import METRICS, Tables
from tables_support import ts, write_empty_tables, write_table


def test_a_person_counts_once_per_owner(spark, scratch):
    star = lambda repo, user, day: {"repo": repo, "user_id": user, "starred_at": ts(day)}
    write_table(scratch, "star_events", [
        star("o/a", 1, "2024-01-05"), star("o/a", 1, "2024-01-05"), star("o/b", 1, "2024-02-05"), star("o/b", 2, "2024-02-29 23:59"),
        star("o/b", None, "2024-02-01"), star("O/b", 1, "2024-02-01"), star("o/b", 3, "2024-04-01"),
    ])
    write_table(scratch, "fork_events", [{"repo": "o/a", "fork_id": 7, "created_at": ts("2024-03-01")}] * 2)
    write_empty_tables(scratch)
    rows = fleet.owner_report(spark, scratch).orderBy("owner", "month").collect()
    assert [(r.owner, r.month.month, r.stars, r.forks, r.new_stargazers, r.stargazers) for r in rows] == [
        ("O", 2, 1, 0, 1, 1), ("o", 1, 1, 0, 1, 1), ("o", 2, 3, 0, 1, 2), ("o", 3, 0, 1, 0, 2), ("o", 4, 1, 0, 1, 3)
    ]
    assert rows[0].views_total is None


def test_growth_is_compared_at_the_same_age(spark, scratch):
    born = ts("2024-01-01")
    write_table(scratch, "repos", [
        {"full_name": "o/a", "created_at": born + dt.timedelta(days=9)}, {"full_name": "o/a", "created_at": born},
        {"full_name": "o/b", "created_at": born}, {"full_name": "o/late", "created_at": ts("2024-03-30")}, {"full_name": "o/null"},
    ])
    write_table(scratch, "star_events", [
        {"repo": "o/a", "user_id": i, "starred_at": born + dt.timedelta(days=day), "fetched_at": born + dt.timedelta(days=90)}
        for i, day in enumerate([-3, 29, 30, 30, 89.9, 90])
    ])
    write_empty_tables(scratch)
    rows = fleet.growth_for_age(spark, scratch).orderBy("repo", "age").collect()
    assert [tuple(r) for r in rows] == [
        ("o/a", 1, 2, 1, 1.0), ("o/a", 2, 4, 1, 1.0), ("o/a", 3, 5, 1, 1.0),
        ("o/b", 1, 0, 1, 0.0), ("o/b", 2, 0, 1, 0.0), ("o/b", 3, 0, 1, 0.0),
    ]


@pytest.mark.parametrize("quantile", [0.0, 0.3, 0.8])
def test_versions_give_back_every_past_state(spark, sf001, quantile):
    t, versions = Tables(spark, sf001), fleet.traffic_versions(spark, sf001).cache()
    shown = lambda df: sorted(map(tuple, df.select("repo", "time", *METRICS).collect()))
    assert shown(versions.filter("known_to is null")) == shown(traffic_history(spark, sf001))
    moment = F.lit(t.traffic_fragments.agg(F.percentile(F.unix_micros("landed_at"), quantile)).first()[0]).cast("long")
    bad = t.traffic_fragments.groupBy("repo", "snapshot_time").agg(F.max("time").alias("last")).filter("last > snapshot_time")
    landed = t.traffic_fragments.join(bad, ["repo", "snapshot_time"], "left_anti").filter(F.unix_micros("landed_at") <= moment)
    held = versions.filter(F.col("known_from").isNull() | (F.unix_micros("known_from") <= moment))
    held = held.filter(F.col("known_to").isNull() | (F.unix_micros("known_to") > moment))
    assert shown(held) == shown(history_from(landed, t.prior_traffic))


def test_spikes_name_what_was_listed_after_them(spark, scratch):
    start = ts("2024-01-01")
    views = {**{day: 10 for day in range(8)}, 8: 500, 40: 900, **{day: 20 for day in range(50, 57)}, 57: 120, 58: 121}
    write_table(scratch, "prior_traffic", [
        {"repo": "o/a", "time": start + dt.timedelta(days=day), **dict.fromkeys(METRICS, n)} for day, n in views.items()
    ])
    listed = lambda day, name, n: {
        "repo": "o/a", "entity_type": "referrer", "snapshot_time": start + dt.timedelta(days=day, hours=23), "entity": name, "views_unique": n
    }
    write_table(scratch, "top_snapshots", [
        listed(5, "old", 3), listed(7, "News", 4), listed(7, "gone", 9), listed(8, "News", 50),
        listed(9, "News", 400), listed(9, "News", 410), listed(9, "old", 5), listed(10, "new", 7),
    ])
    write_empty_tables(scratch)
    rows = fleet.spike_sources(spark, scratch, f"{scratch}/unexplained").orderBy("entity").collect()
    assert [(str(r.day), r.visitors, r.usual, r.entity, r.before, r.after) for r in rows] == [
        ("2024-01-09", 500, 10.0, "News", 4, 410), ("2024-01-09", 500, 10.0, "old", None, 5)
    ]
    assert [str(r.day) for r in spark.read.parquet(f"{scratch}/unexplained").collect()] == ["2024-02-28"]
