"""Hand-worked cases for reconciling traffic snapshots; each next to a second repo."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapseries.operators import reconcile as rc
from snapseries.operators import summary as sm
from snapseries.plans import traffic
from snapseries.sources.tables import SCHEMAS
from tables_support import ts, utc, write_empty_tables, write_table


def frag(repo, snap, day, ct=None, cu=None, vt=None, vu=None, landed=None):
    return {
        "repo": repo, "snapshot_time": ts(snap), "time": ts(day), "clones_total": ct, "clones_unique": cu,
        "views_total": vt, "views_unique": vu, "landed_at": ts(landed or snap),
    }


def test_each_metric_takes_its_own_maximum(spark, scratch):
    write_table(scratch, "traffic_fragments", [
        frag("o/a", "2024-03-02 23:00", "2024-03-01", 0, 0, 10, 4),
        frag("o/a", "2024-03-03 23:00", "2024-03-01", 0, 0, 40, 6),
        frag("o/a", "2024-03-04 23:00", "2024-03-01", 0, 0, 12, 9),
        frag("o/b", "2024-03-02 23:00", "2024-03-01", 1, 1, 7, 7),
    ])
    write_empty_tables(scratch)
    rows = {r["repo"]: r for r in traffic.traffic_history(spark, scratch).collect()}
    assert (rows["o/a"]["views_total"], rows["o/a"]["views_unique"]) == (40, 9)
    assert (rows["o/b"]["views_total"], rows["o/b"]["views_unique"]) == (7, 7)


def test_empty_cells_are_zero_and_missing_days_stay_absent(spark, scratch):
    write_table(scratch, "traffic_fragments", [
        frag("o/a", "2024-03-04 23:00", "2024-03-01", 2, None, 5, 1),
        frag("o/a", "2024-03-04 23:00", "2024-03-03", None, None, 3, 1),
    ])
    write_empty_tables(scratch)
    got = sorted((utc(r["time"]), r["clones_total"], r["clones_unique"]) for r in traffic.traffic_history(spark, scratch).collect())
    assert got == [(ts("2024-03-01"), 2, 0), (ts("2024-03-03"), 0, 0)]


def test_late_fragments_raise_days_and_duplicates_change_nothing(spark):
    schema = SCHEMAS["prior_traffic"]
    previous = spark.createDataFrame([("o/a", ts("2024-03-01"), 0, 0, 40, 1)], schema)
    first = rc.merge_aggregate(previous, spark.createDataFrame([frag_row("2024-03-01", 12)], SCHEMAS["traffic_fragments"]))
    assert [r["views_total"] for r in first.collect()] == [40]
    late = spark.createDataFrame([frag_row("2024-03-01", 41, landed="2025-03-05 10:00")], SCHEMAS["traffic_fragments"])
    second = rc.merge_aggregate(first, late)
    assert [r["views_total"] for r in second.collect()] == [41]
    again = rc.merge_aggregate(second, late.unionByName(late))
    assert [r["views_total"] for r in again.collect()] == [41]


def frag_row(day, views_total, landed=None):
    r = frag("o/a", "2024-03-04 23:00", day, 0, 0, views_total, 1, landed)
    return tuple(r[f.name] for f in SCHEMAS["traffic_fragments"].fields)


def test_unique_totals_sum_daily_uniques(spark):
    daily = spark.createDataFrame(
        [("o/a", ts("2024-03-01"), 1, 1, 5, 3), ("o/a", ts("2024-03-02"), 1, 1, 5, 3)], SCHEMAS["prior_traffic"]
    )
    assert sm.traffic_totals(daily).first()["views_unique"] == 6


def test_a_day_at_the_snapshot_time_is_fine_one_second_later_is_not(spark, scratch):
    write_table(scratch, "traffic_fragments", [
        frag("o/a", "2024-03-02 00:00", "2024-03-02", 1, 1, 1, 1),
        {**frag("o/b", "2024-03-02 00:00", "2024-03-01", 1, 1, 1, 1), "time": ts("2024-03-02 00:00:01")},
    ])
    write_empty_tables(scratch)
    bad = traffic.future_samples(spark, scratch).collect()
    assert [r["repo"] for r in bad] == ["o/b"]
    assert [r["repo"] for r in traffic.traffic_history(spark, scratch).collect()] == ["o/a"]


def test_ranges_of_exactly_the_threshold_stay_linear(spark):
    daily = spark.createDataFrame(
        [("o/a", ts("2024-03-01"), 0, 0, 0, 0), ("o/a", ts("2024-03-02"), 100, 101, 0, 0)], SCHEMAS["prior_traffic"]
    )
    scale = {r["metric"]: r["scale"] for r in sm.range_profile(daily, 100).collect()}
    assert scale["clones_total"] == "linear" and scale["clones_unique"] == "symlog"


def test_incremental_folding_equals_rebuild_on_shuffled_batches(spark, scratch):
    rows = [
        frag("o/a", f"2024-03-{d + 14:02d} 23:00", f"2024-03-{d:02d}", d, 1, 10 * d, d,
             landed=f"{2022 + d % 4}-06-01")
        for d in range(1, 12)
    ]
    write_table(scratch, "traffic_fragments", rows)
    write_table(scratch, "prior_traffic", [
        {"repo": "o/a", "time": ts("2024-03-02"), "clones_total": 9, "clones_unique": 9, "views_total": 0, "views_unique": 0}
    ])
    write_empty_tables(scratch)
    assert traffic.incremental_equals_rebuild(spark, scratch).count() == 0
    late = traffic.late_landing_revisions(spark, scratch)
    assert late.where(F.col("without_late").isNotNull() & (F.col("without_late") > F.col("with_late"))).count() == 0
