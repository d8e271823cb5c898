"""A landing run stores snapshots, replaces listed histories and lists bad input."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from tables_support import ts


def payload(pid, repo, kind, snap, body, page=1):
    return (pid, repo, kind, ts(snap), page, body)


def stars(*items):
    return json.dumps([{"starred_at": t, "user": {"login": f"u{i}", "id": i}} for i, t in items])


def test_appending_to_the_change_log_keeps_it_a_change_log(spark, sf001, scratch):
    from snapseries.operators.counters import change_only_log
    from snapseries.plans import growth
    from snapseries.sources.tables import Tables

    samples = Tables(spark, sf001).star_samples
    early = samples.where(F.col("sampled_at") < F.lit("2023-06-01").cast("timestamp"))
    late = samples.where(F.col("sampled_at") >= F.lit("2023-06-01").cast("timestamp"))
    growth.append_change_log(spark, early, f"{scratch}/log")
    log = growth.append_change_log(spark, late, f"{scratch}/log")
    again = growth.append_change_log(spark, late, f"{scratch}/log")
    want = change_only_log(samples)
    assert log.count() == want.count() and log.exceptAll(want.select(*log.columns)).count() == 0
    assert again.exceptAll(log).count() == 0 and again.count() == log.count()
