"""Laws: results do not depend on row order or batching, and keys stay isolated."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snapseries.operators import counters as ct
from snapseries.operators import reconcile as rc
from snapseries.sources.tables import Tables


def test_traffic_history_ignores_order_and_batching(spark, sf001):
    t = Tables(spark, sf001)
    frags = t.traffic_fragments
    full = rc.traffic_history(frags, t.prior_traffic)
    # Cut the fragments into three landing batches by a hash, whole snapshots each.
    tagged = frags.withColumn("_b", F.pmod(F.hash("repo", "snapshot_time"), F.lit(3)))
    state = t.prior_traffic
    for b in (2, 0, 1):
        state = rc.traffic_history(tagged.where(F.col("_b") == b).drop("_b"), state)
    assert state.count() == full.count()
    assert state.exceptAll(full.select(*state.columns)).count() == 0


def test_adding_a_repo_changes_no_other_repo(spark, sf001):
    t = Tables(spark, sf001)
    donor = t.traffic_fragments.select("repo").distinct().orderBy("repo").first()["repo"]
    extra = t.traffic_fragments.where(F.col("repo") == donor).withColumn("repo", F.lit("new/repo"))
    before = rc.traffic_history(t.traffic_fragments, t.prior_traffic)
    after = rc.traffic_history(t.traffic_fragments.unionByName(extra), t.prior_traffic)
    assert after.where("repo <> 'new/repo'").exceptAll(before).count() == 0
    assert after.where("repo = 'new/repo'").count() == before.where(F.col("repo") == donor).count()

    stars_extra = t.star_events.where(F.col("repo") == "quillmesh/lattice-forge").withColumn("repo", F.lit("new/repo"))
    s_before = ct.star_series(t.star_events, t.stored_star_daily, t.star_samples)
    s_after = ct.star_series(t.star_events.unionByName(stars_extra), t.stored_star_daily, t.star_samples)
    assert s_after.where("repo <> 'new/repo'").exceptAll(s_before).count() == 0


def test_running_counts_end_at_the_event_count(spark, sf001):
    t = Tables(spark, sf001)
    numbered = ct.cumulative_events(ct.distinct_stars(t.star_events), "starred_at", "user_id", "n")
    last = {r["repo"]: r["m"] for r in numbered.groupBy("repo").agg(F.max("n").alias("m")).collect()}
    counts = {r["repo"]: r["count"] for r in ct.distinct_stars(t.star_events).groupBy("repo").count().collect()}
    assert last == counts


def test_thinning_keeps_the_last_point_and_the_maximum(spark, sf001):
    t = Tables(spark, sf001)
    series = ct.star_series(t.star_events, t.stored_star_daily, t.star_samples)
    thinned = ct.downsample_bounded(series, "value", 50)
    a = {r["repo"]: (r["hi"], r["top"]) for r in series.groupBy("repo").agg(F.max("time").alias("hi"), F.max("value").alias("top")).collect()}
    b = {r["repo"]: (r["hi"], r["top"]) for r in thinned.groupBy("repo").agg(F.max("time").alias("hi"), F.max("value").alias("top")).collect()}
    assert a == b


def test_shuffled_input_gives_the_same_change_log(spark, sf001):
    t = Tables(spark, sf001)
    rows = t.star_samples.collect()
    random.Random(3).shuffle(rows)
    shuffled = spark.createDataFrame(rows + rows[:50], t.star_samples.schema).repartition(7)
    assert sorted(ct.change_only_log(shuffled).collect()) == sorted(ct.change_only_log(t.star_samples).collect())
