"""Hand-worked cases for leaders: ties, prefixes, unknown cells and the 5-day thinning."""

from __future__ import annotations

import datetime as dt

import pytest

from snapseries.operators import leaders as ld
from snapseries.plans import toplists
from tables_support import ts, utc, write_empty_tables, write_table


def top(repo, etype, snap, entity, vu, vt=1):
    return {"repo": repo, "entity_type": etype, "snapshot_time": ts(snap), "entity": entity,
            "views_total": vt, "views_unique": vu, "landed_at": ts(snap)}


def test_ties_rank_by_name_in_binary_order(spark, scratch):
    write_table(scratch, "top_snapshots", [
        top("o/a", "referrer", "2024-01-01 23:00", e, v) for e, v in [("b", 5), ("a", 5), ("Z", 5), ("c", 9)]
    ] + [top("o/b", "referrer", "2024-01-01 23:00", "a", 1)])
    write_empty_tables(scratch)
    ranks = toplists.rank_entities(spark, scratch).where("repo = 'o/a'").orderBy("rank").collect()
    assert [r["entity"] for r in ranks] == ["c", "Z", "a", "b"]


def test_prefix_ignores_path_segments(spark, scratch):
    write_table(scratch, "top_snapshots", [
        top("o/r", "path", "2024-01-01 23:00", "/o/r", 3), top("o/r", "path", "2024-01-01 23:00", "/o/r/x", 2),
        top("o/s", "path", "2024-01-01 23:00", "/o/s/blob", 3), top("o/s", "path", "2024-01-01 23:00", "/o/s/branches", 2),
        top("o/t", "path", "2024-01-01 23:00", "/o/t/only", 1),
    ])
    write_empty_tables(scratch)
    names = {(r["repo"], r["entity"]) for r in toplists.rank_entities(spark, scratch).collect()}
    assert names == {("o/r", "/"), ("o/r", "/x"), ("o/s", "lob"), ("o/s", "ranches"), ("o/t", "/")}


def test_root_with_and_without_slash_merge_by_maximum(spark, scratch):
    write_table(scratch, "top_snapshots", [
        top("o/r", "path", "2024-01-01 23:00", "/o/r", 14), top("o/r", "path", "2024-01-01 23:00", "/o/r/", 28),
    ])
    write_empty_tables(scratch)
    rows = toplists.top_paths(spark, scratch).collect()
    assert [(r["entity"], r["views_unique_norm"]) for r in rows] == [("/", 2.0)]


def test_absence_is_unknown_not_zero(spark, scratch):
    write_table(scratch, "top_snapshots", [
        top("o/a", "referrer", "2024-01-01 23:00", "a", 5), top("o/a", "referrer", "2024-01-02 23:00", "a", 6),
        top("o/a", "referrer", "2024-01-02 23:00", "b", 1),
    ])
    write_empty_tables(scratch)
    grid = {(r["entity"], utc(r["time"])): r["views_unique"] for r in toplists.top_referrers(spark, scratch).collect()}
    assert len(grid) == 4 and grid[("b", ts("2024-01-01"))] is None


def long_grid(spark, repo, days):
    base = ts("2020-01-01")
    rows = [(repo, "referrer", k, f"e{k}", base + dt.timedelta(days=d), 10 + d % 3)
            for k in range(1, 8) for d in range(days)]
    return spark.createDataFrame(rows, "repo string, entity_type string, rank int, entity string, time timestamp, views_unique long")


def test_thinning_gate_counts_cells(spark):
    grid = long_grid(spark, "o/short", 428).unionByName(long_grid(spark, "o/long", 429))
    out = {r["repo"]: r["n"] for r in ld.gated_thin(grid).groupBy("repo").count().withColumnRenamed("count", "n").collect()}
    assert out["o/short"] == 7 * 428 and out["o/long"] < 7 * 429


def test_a_bin_keeps_the_last_known_value_and_empty_bins_stay(spark):
    base = ts("2024-01-01")
    rows = [("o/a", "referrer", 1, "a", base + dt.timedelta(days=d), v) for d, v in [(0, 1), (6, 9), (7, 4), (8, None), (15, 2)]]
    grid = spark.createDataFrame(rows, "repo string, entity_type string, rank int, entity string, time timestamp, views_unique long")
    got = sorted((utc(r["time"]), r["views_unique"]) for r in ld.thin_last(grid).collect())
    assert got == [(base, 1), (base + dt.timedelta(days=5), None), (base + dt.timedelta(days=10), 4),
                   (base + dt.timedelta(days=15), 2)]


def test_tasks_of_leader_steps_are_not_merged(spark, scratch):
    write_table(scratch, "top_snapshots", [top(f"o/{k}", "path", "2024-01-01 23:00", "/a", 1) for k in range(50)])
    write_empty_tables(scratch)
    days = toplists.leader_tables(toplists._top(spark, scratch)).days
    assert days.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("job", [toplists.downsample_last, toplists.top_paths])
def test_leader_steps_take_no_tasks_from_a_join(spark, scratch, job):
    """The tasks of a join by repository may be merged, whatever shuffle was asked for before or after it."""
    write_empty_tables(scratch)
    plan = job(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("job", [toplists.entity_daily_max, toplists.top_paths, toplists.top_referrers])
def test_list_rows_are_shuffled_before_they_are_grouped(spark, scratch, job):
    """Where they are read, one task would gather the entities and days of a whole file."""
    write_empty_tables(scratch)
    plan = job(spark, scratch)._jdf.queryExecution().sparkPlan().toString()
    below_first_shuffle = plan[plan.rindex("REPARTITION_BY_NUM"):]
    assert "Scan" in below_first_shuffle and "Aggregate" not in below_first_shuffle


@pytest.mark.parametrize("job", [toplists.top_series_json, toplists.downsample_last, toplists.top_paths, toplists.top_referrers])
def test_short_and_thinned_grids_come_from_one_pass(spark, scratch, job):
    write_empty_tables(scratch)
    assert "Union" not in job(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
