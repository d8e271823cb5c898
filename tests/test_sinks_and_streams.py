"""Versioned publishing, compaction and the streaming twins across restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from snapseries.operators import reconcile as rc
from snapseries.operators.counters import change_only_log
from snapseries.plans import growth, traffic
from snapseries.sources import sinks
from snapseries.sources.tables import Tables
from snapseries.streaming import change_log, daily_max
from snapseries.streaming import traffic as stream_traffic
from snapseries.streaming.common import folder_stream
from tables_support import arrow_schema, ts, utc, write_table


def test_publish_refuses_to_replace_unnamed_history(spark, scratch):
    store = f"{scratch}/store"
    df = spark.range(3).withColumnRenamed("id", "x")
    sinks.publish(df, store, replaces=False)
    with pytest.raises(sinks.StoreExistsError):
        sinks.publish(df, store, replaces=False)
    sinks.publish(df.where("x > 0"), store, replaces=True)
    assert sorted(r["x"] for r in sinks.read_latest(spark, store).collect()) == [1, 2]
    assert sinks.versions(spark, store).count() == 2


def test_compaction_consumes_each_snapshot_once(spark, sf001, scratch):
    t = Tables(spark, sf001)
    store, manifest = f"{scratch}/traffic", f"{scratch}/manifest"
    sinks.publish(t.prior_traffic, store, replaces=False)
    first = traffic.compact(spark, t.traffic_fragments, store, manifest, f"{scratch}/s1")
    expected = rc.traffic_history(t.traffic_fragments, t.prior_traffic)
    after_first = sinks.read_latest(spark, store)
    assert first.count() > 0
    assert after_first.exceptAll(expected.select(*after_first.columns)).count() == 0
    assert expected.count() == after_first.count()
    second = traffic.compact(spark, t.traffic_fragments, store, manifest, f"{scratch}/s2")
    assert second.count() == 0
    assert sinks.read_latest(spark, store).exceptAll(after_first).count() == 0
    bad = rc.future_snapshots(t.traffic_fragments).select("repo", "snapshot_time")
    assert first.join(bad, ["repo", "snapshot_time"]).count() == 0


def split_into_files(spark, table_df, name, folder, order_col, parts):
    """Write a table as ``parts`` parquet files in ``order_col`` order, one landing each."""
    os.makedirs(folder, exist_ok=True)
    pdf = table_df.toPandas().sort_values(order_col).reset_index(drop=True)
    schema = arrow_schema(name)
    import pyarrow as pa

    size = -(-len(pdf) // parts)
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), f"{folder}/part-{i:03d}.parquet")


def test_traffic_stream_equals_batch_across_a_restart(spark, sf001, scratch):
    t = Tables(spark, sf001)
    folder = f"{scratch}/landing"
    # Snapshots land whole, one delivery per file: cut by landing time.
    frags = t.traffic_fragments
    split_into_files(spark, frags, "traffic_fragments", folder, ["landed_at", "repo", "snapshot_time"], 6)
    args = dict(prior=t.prior_traffic, store=f"{scratch}/store", checkpoint=f"{scratch}/cp", future_log=f"{scratch}/future")
    stream_traffic.merge_stream(spark, folder_stream(spark, folder, "traffic_fragments", 1), stop_after_batches=2, **args)
    out = stream_traffic.merge_stream(spark, folder_stream(spark, folder, "traffic_fragments", 1), **args)
    batch = traffic.history_from(frags, t.prior_traffic)
    assert out.count() == batch.count()
    assert out.exceptAll(batch.select(*out.columns)).count() == 0
    listed = stream_traffic.future_snapshots_listed(spark, f"{scratch}/future")
    assert listed.count() == rc.future_snapshots(frags).count()


def test_daily_max_stream_survives_a_restart(spark, sf001, scratch):
    t = Tables(spark, sf001)
    folder = f"{scratch}/samples"
    # Arrival order differs from time order: files cut by count, not by time.
    split_into_files(spark, t.star_samples, "star_samples", folder, ["stargazers_count"], 5)
    kwargs = dict(keys=["repo"], time_col="sampled_at", values={"stargazers_count": "stars"},
                  store=f"{scratch}/store", checkpoint=f"{scratch}/cp")
    daily_max.maintain_daily_max(spark, folder_stream(spark, folder, "star_samples", 1), stop_after_batches=2, **kwargs)
    out = daily_max.maintain_daily_max(spark, folder_stream(spark, folder, "star_samples", 1), **kwargs)
    from snapseries.operators.counters import resample_daily

    want = resample_daily(t.star_samples.withColumnRenamed("sampled_at", "time"), "stargazers_count", "stars")
    assert out.count() == want.count()
    assert out.select("repo", "time", "stars").exceptAll(want).count() == 0


def test_change_log_stream_handles_any_arrival_order(spark, sf001, scratch):
    t = Tables(spark, sf001)
    folder = f"{scratch}/samples"
    split_into_files(spark, t.star_samples, "star_samples", folder, ["stargazers_count", "sampled_at"], 4)
    kwargs = dict(store=f"{scratch}/log", checkpoint=f"{scratch}/cp")
    change_log.maintain_change_log(spark, folder_stream(spark, folder, "star_samples", 1), stop_after_batches=2, **kwargs)
    out = change_log.maintain_change_log(spark, folder_stream(spark, folder, "star_samples", 1), **kwargs)
    want = change_only_log(t.star_samples)
    assert out.count() == want.count()
    assert out.exceptAll(want.select(*out.columns)).count() == 0


def write_files(spark, files_df, folder):
    for r in files_df.collect():
        target = os.path.join(folder, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write(r["body"])


def test_a_bad_snapshot_split_over_batches_leaves_no_rows(spark, scratch):
    """Made-up fragments: one snapshot shows only in its second file that its clock was wrong."""
    good = dict(repo="o/r", snapshot_time=ts("2024-03-05 23:00"), views_total=3)
    bad = dict(repo="o/r", snapshot_time=ts("2024-03-06 01:00"), views_total=900)
    files = [[{**good, "time": ts("2024-03-05")}, {**bad, "time": ts("2024-03-05")}], [{**bad, "time": ts("2024-03-07")}], [{**bad, "time": ts("2024-03-01")}]]
    folder = f"{scratch}/landing"
    for i, rows in enumerate(files):
        write_table(folder, "traffic_fragments", rows)
        os.rename(f"{folder}/traffic_fragments.parquet", f"{folder}/{i}.parquet")
    args = dict(prior=None, store=f"{scratch}/store", checkpoint=f"{scratch}/cp", future_log=f"{scratch}/future")
    for stop in (1, None):
        out = stream_traffic.merge_stream(spark, folder_stream(spark, folder, "traffic_fragments", 1), stop_after_batches=stop, **args)
    assert [(utc(r.time), r.views_total, r.clones_total) for r in out.collect()] == [(ts("2024-03-05"), 3, 0)]


def test_a_late_sample_turns_a_repeat_into_a_change(spark, scratch):
    samples = lambda *rows: spark.createDataFrame([("o/r", ts(day), n) for day, n in rows], "repo string, sampled_at timestamp, stargazers_count long")
    growth.append_change_log(spark, samples(("2024-03-01", 5), ("2024-03-10", 5)), scratch)
    log = growth.append_change_log(spark, samples(("2024-03-05", 7)), scratch)
    assert sorted(r.stargazers_count for r in log.collect()) == [5, 5, 7]


def test_daily_max_lateness_bound_drops_only_rows_behind_the_watermark(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    def day(d):
        return dt.datetime(2024, 1, d, 12, tzinfo=dt.timezone.utc)

    folder = f"{scratch}/samples"
    os.makedirs(folder)
    # Spark checks rows against the watermark of the batch before, so the
    # late row comes two batches after the one that moved the watermark.
    files = [
        [("o/a", day(10), 5)],
        [("o/b", day(10), 3)],
        # The first row is nine days behind the newest time seen so far.
        [("o/a", day(1), 7), ("o/a", day(10), 6)],
    ]
    schema = arrow_schema("star_samples")
    for i, rows in enumerate(files):
        cols = list(zip(*rows))
        table = pa.table({"repo": cols[0], "sampled_at": cols[1], "stargazers_count": cols[2]}, schema=schema)
        pq.write_table(table, f"{folder}/part-{i:03d}.parquet")

    def run(name, lateness):
        out = daily_max.maintain_daily_max(
            spark, folder_stream(spark, folder, "star_samples", 1), ["repo"], "sampled_at",
            {"stargazers_count": "stars"}, f"{scratch}/{name}/store", f"{scratch}/{name}/cp", lateness=lateness,
        )
        return sorted((r["repo"], r["time"].day, r["stars"]) for r in out.collect())

    assert run("bounded", "1 day") == [("o/a", 10, 6), ("o/b", 10, 3)]
    assert run("unbounded", None) == [("o/a", 1, 7), ("o/a", 10, 6), ("o/b", 10, 3)]


def test_change_log_tails_replace_rows_a_late_sample_invalidates(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    def t(h):
        return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)

    batches = [
        [("o/a", t(1), 5), ("o/a", t(30), 6), ("o/a", t(50), 5), ("o/b", t(2), 1)],
        # Late, between two logged samples: 6 then 7 then 5 are all changes.
        [("o/a", t(40), 7), ("o/b", t(3), 1)],
        # Late, between the first two: 6 at t(20) makes t(30)'s 6 no change.
        [("o/a", t(20), 6), ("o/a", t(1), 5)],
        # A sample without a time sorts first and forces a whole recomputation.
        [("o/b", None, 4), ("o/c", t(5), 9)],
        [("o/a", t(60), 5), ("o/c", t(4), 9)],
    ]
    folder = f"{scratch}/samples"
    os.makedirs(folder)
    schema = arrow_schema("star_samples")
    for i, rows in enumerate(batches):
        cols = list(zip(*rows))
        table = pa.table({"repo": cols[0], "sampled_at": cols[1], "stargazers_count": cols[2]}, schema=schema)
        pq.write_table(table, f"{folder}/part-{i:03d}.parquet")
    kwargs = dict(store=f"{scratch}/log", checkpoint=f"{scratch}/cp")
    change_log.maintain_change_log(spark, folder_stream(spark, folder, "star_samples", 1), stop_after_batches=3, **kwargs)
    out = change_log.maintain_change_log(spark, folder_stream(spark, folder, "star_samples", 1), **kwargs)
    everything = spark.read.schema(out.schema).parquet(folder)
    want = change_only_log(everything)
    assert sorted(out.collect(), key=str) == sorted(want.select(*out.columns).collect(), key=str)
    got_a = [(r["sampled_at"].hour + 24 * (r["sampled_at"].day - 1), r["stargazers_count"])
             for r in out.where("repo = 'o/a'").orderBy("sampled_at").collect()]
    assert got_a == [(1, 5), (20, 6), (40, 7), (50, 5)]


def test_snapshot_figures_group_the_fragments_once(spark, sf001):
    extent = rc.snapshot_extent(Tables(spark, sf001).traffic_fragments)
    plan = extent._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Aggregate") == 2  # before and after the shuffle
