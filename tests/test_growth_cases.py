"""Hand-worked cases for star and fork growth, bins and gates."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapseries.functions.timecols import MICROS_PER_HOUR, bin_width_hours, end_anchored_label
from snapseries.operators import counters as ct
from snapseries.operators.ordering import number_in_order, previous_value
from snapseries.plans import growth
from tables_support import ts, utc, write_empty_tables, write_table

H = dt.timedelta(hours=1)


def test_end_anchored_bins_are_closed_at_their_end(spark):
    base = ts("2024-01-01")
    rows = [("o/a", base + h * H, v) for h, v in [(0, 1), (2, 2), (3, 3), (7, 4), (12, 5)]]
    df = spark.createDataFrame(rows, "repo string, time timestamp, value long")
    hi = df.agg(F.max("time")).first()[0]
    label = end_anchored_label("time", F.lit(hi), F.lit(5 * MICROS_PER_HOUR))
    got = sorted((utc(r["t"]), r["v"]) for r in df.groupBy(label.alias("t")).agg(F.max("value").alias("v")).collect())
    assert got == [(base + 2 * H, 2), (base + 7 * H, 4), (base + 12 * H, 5)]


def test_bin_width_rounds_down_and_is_at_least_one_hour(spark):
    base = ts("2024-01-01")
    df = spark.createDataFrame([(base, base + h * H) for h in (99, 199, 200)], "lo timestamp, hi timestamp")
    assert [r[0] for r in df.select(bin_width_hours("lo", "hi")).collect()] == [1, 1, 2]


def series(spark, repo, n, start="2020-01-01"):
    base = ts(start)
    return [(repo, base + i * dt.timedelta(minutes=10), i + 1) for i in range(n)]


def test_only_series_above_the_gate_are_thinned(spark):
    rows = series(spark, "o/fifty", 50) + series(spark, "o/fiftyone", 51)
    df = spark.createDataFrame(rows, "repo string, time timestamp, value long")
    out = {r["repo"]: r["n"] for r in ct.downsample_adaptive(df, "value", 50).groupBy("repo").agg(F.count("*").alias("n")).collect()}
    assert out["o/fifty"] == 50 and out["o/fiftyone"] < 51
    thinned = ct.downsample_adaptive(df, "value", 50).where("repo = 'o/fiftyone'")
    last = thinned.orderBy(F.col("time").desc()).first()
    assert last["value"] == 51 and utc(last["time"]) == rows[-1][1]


def test_fork_gate_is_eighty(spark, scratch):
    base = ts("2021-01-01")
    forks = [{"fork_id": i, "repo": "o/eighty", "owner_login": "x", "created_at": base + i * dt.timedelta(minutes=10), "fetched_at": base}
             for i in range(80)]
    forks += [{"fork_id": 1000 + i, "repo": "o/more", "owner_login": "x", "created_at": base + i * dt.timedelta(minutes=10), "fetched_at": base}
              for i in range(81)]
    write_table(scratch, "fork_events", forks)
    write_empty_tables(scratch)
    out = {r["repo"]: r["n"] for r in growth.fork_history_thinned(spark, scratch).groupBy("repo").count().withColumnRenamed("count", "n").collect()}
    assert out["o/eighty"] == 80 and out["o/more"] < 81


def test_equal_times_get_different_running_counts(spark):
    base = ts("2024-01-01")
    df = spark.createDataFrame([("o/a", base + H, 2), ("o/a", base + H, 1), ("o/a", base + 2 * H, 3)],
                               "repo string, created_at timestamp, fork_id long")
    assert [r["n"] for r in ct.cumulative_events(df, "created_at", "fork_id", "n").orderBy("n").collect()] == [1, 2, 3]


def test_daily_counter_keeps_the_maximum(spark):
    df = spark.createDataFrame([("o/a", ts("2024-01-01 10:00"), 12), ("o/a", ts("2024-01-01 11:00"), 11)],
                               "repo string, time timestamp, value long")
    assert [r["stars"] for r in ct.resample_daily(df, "value", "stars").collect()] == [12]


def test_change_log_keeps_falls_and_is_idempotent(spark):
    base = ts("2024-01-01")
    rows = [("o/a", base + i * H, v) for i, v in enumerate([5, 5, 6, 6, 5])] + [("o/b", base, 1)]
    df = spark.createDataFrame(rows, "repo string, sampled_at timestamp, stargazers_count long")
    log = ct.change_only_log(df)
    assert [r["stargazers_count"] for r in log.where("repo = 'o/a'").orderBy("sampled_at").collect()] == [5, 6, 5]
    assert sorted(ct.change_only_log(log).collect()) == sorted(log.collect())


def test_samples_after_the_base_are_spliced(spark, scratch):
    base = ts("2024-01-01")
    write_table(scratch, "star_events", [
        {"repo": "o/a", "user_id": u, "starred_at": base + h * H, "page": 1, "position": u, "fetched_at": base}
        for u, h in [(1, 2), (2, 10), (2, 10)]
    ])
    write_table(scratch, "star_samples", [
        {"repo": "o/a", "sampled_at": base + h * H + dt.timedelta(microseconds=250), "stargazers_count": c}
        for h, c in [(9, 7), (10, 8), (11, 9)]
    ] + [{"repo": "o/s", "sampled_at": base, "stargazers_count": 4}])
    write_empty_tables(scratch)
    series_rows = ct.star_series(*(spark.read.parquet(f"{scratch}/{n}.parquet") for n in ("star_events", "stored_star_daily", "star_samples")))
    got = sorted((r["repo"], utc(r["time"]), r["value"]) for r in series_rows.collect())
    assert got == [("o/a", base + 2 * H, 1), ("o/a", base + 10 * H, 2), ("o/a", base + 11 * H, 9), ("o/s", base, 4)]


def test_two_level_numbering_equals_one_window(spark):
    rng = random.Random(7)
    base = ts("2023-01-01")
    rows = [("hot" if rng.random() < 0.5 else f"r{rng.randint(0, 4)}", base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20)), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "repo string, time timestamp, id long")
    w = Window.partitionBy("repo").orderBy("time", "id")
    want = df.withColumn("n", F.row_number().over(w)).withColumn("prev", F.lag("id").over(w))
    got = number_in_order(df, ["repo"], ["time", "id"], "n")
    got = previous_value(got, ["repo"], ["time", "id"], "id", "prev")
    assert sorted(got.select("repo", "id", "n", "prev").collect()) == sorted(want.select("repo", "id", "n", "prev").collect())


def test_numbering_up_to_a_cap_keeps_exactly_the_first_rows(spark):
    rng = random.Random(11)
    base = ts("2023-01-01")
    # A hot key spread over many days, a key below the cap and one whose cap falls inside a day.
    rows = [("hot", base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 60)), i) for i in range(2000)]
    rows += [("small", base + dt.timedelta(hours=i), 5000 + i) for i in range(30)]
    rows += [("oneday", base + dt.timedelta(seconds=i % 7), 6000 + i) for i in range(300)]
    df = spark.createDataFrame(rows, "repo string, time timestamp, id long")
    w = Window.partitionBy("repo").orderBy("time", "id")
    for cap in (1, 100, 250):
        want = df.withColumn("n", F.row_number().over(w)).where(F.col("n") <= cap)
        got = number_in_order(df, ["repo"], ["time", "id"], "n", upto=cap)
        assert sorted(got.select("repo", "id", "n").collect()) == sorted(want.select("repo", "id", "n").collect())


def test_thinned_span_equals_the_ends_of_the_thinned_series(spark):
    rng = random.Random(7)
    base = ts("2021-03-01")
    rows = []
    for k, n in enumerate([1, 49, 50, 51, 80, 81, 400]):
        times = sorted(base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 900)) for _ in range(n))
        rows += [(f"o/r{k}", t, i + 1, i) for i, t in enumerate(times)]
    rows.append(("o/nulls", None, 1, 0))
    df = spark.createDataFrame(rows, "repo string, time timestamp, value long, tiebreak long")
    for above in (50, 80):
        span = ct.thinned_span(ct.series_extent(df), above)
        for thinned in (
            ct.downsample_adaptive(df, "value", above),
            ct.thinned_running_count(df, "time", "tiebreak", "value", above),
        ):
            want = thinned.groupBy("repo").agg(F.min("time").alias("first"), F.max("time").alias("last"))
            assert sorted(span.collect()) == sorted(want.collect())
