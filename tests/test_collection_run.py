"""A delivery of responses is landed whole: counts agree with what was written, and bad listings change nothing."""

from __future__ import annotations

import json

from snapseries.plans.collection import collect
from snapseries.sources import sinks
from snapseries.sources.tables import SCHEMAS
from tables_support import ts, utc


def star(user: int, at: str | None) -> dict:
    return {"starred_at": at, "user": {"login": f"u{user}", "id": user}}


def delivery(spark, *calls):
    rows = [(i, repo, kind, ts(day), page, body if body is None or isinstance(body, str) else json.dumps(body)) for i, (repo, kind, day, page, body) in enumerate(calls)]
    return spark.createDataFrame(rows, SCHEMAS["api_payloads"])


def told(receipts) -> dict:
    return {(r.repo, utc(r.snapshot_time).day, r.dataset): (r.payloads, r.bad_payloads, r.skipped, r.rows) for r in receipts.collect()}


def test_two_deliveries(spark, scratch):
    day, noon = "2024-03-01", "2024-03-01T12:00:00Z"
    first = delivery(
        spark,
        ("o/a", "views", day, 1, {"count": 3, "views": [{"timestamp": noon, "count": 3, "uniques": 1}, {"timestamp": 7, "count": 3}, {"count": 1}]}),
        ("o/a", "clones", day, 1, {"clones": [{"timestamp": noon, "count": 2, "uniques": 2}, {"timestamp": "2024-02-29T00:00:00Z", "count": 0}]}),
        ("o/a", "referrers", day, 1, [{"referrer": "Searchly", "count": 5, "uniques": 2}, {"count": 5}, {"referrer": "Searchly", "count": 5, "uniques": 2}]),
        ("o/a", "paths", day, 1, {"message": "made-up error"}),
        ("o/a", "stargazers", day, 1, [star(1, noon), star(2, noon), star(1, noon)]),
        ("o/a", "stargazers", day, 2, [star(3, "soon")]),
        ("o/b", "stargazers", day, 1, [star(9, noon)]),
        ("o/b", "forks", day, 1, []),
        ("o/b", "views", day, 1, None),
        ("o/b", "unknown", day, 1, []),
    )
    assert told(collect(first, scratch)) == {
        ("o/a", 1, "traffic"): (2, 0, 2, 2), ("o/a", 1, "referrers"): (1, 0, 1, 2), ("o/a", 1, "paths"): (1, 1, 0, 0),
        ("o/a", 1, "stars"): (2, 0, 1, 3), ("o/b", 1, "stars"): (1, 0, 0, 1), ("o/b", 1, "forks"): (1, 0, 0, 0), ("o/b", 1, "traffic"): (1, 1, 0, 0),
    }
    traffic = spark.read.parquet(f"{scratch}/traffic").orderBy("time").collect()
    assert [(r.clones_total, r.clones_unique, r.views_total, r.views_unique) for r in traffic] == [(0, None, None, None), (2, 2, 3, 1)]
    assert sorted(r.payload_id for r in spark.read.parquet(f"{scratch}/bad_payloads").collect()) == [3, 8]
    assert spark.read.parquet(f"{scratch}/referrers").count() == 2

    second = delivery(
        spark,
        ("o/a", "stargazers", "2024-03-02", 1, [star(1, noon)]),
        ("o/a", "stargazers", "2024-03-02", 2, '[{"starred_at": "2024-'),
        ("o/b", "stargazers", "2024-03-02", 1, [star(8, noon), star(9, noon)]),
        ("o/b", "stargazers", "2024-03-03", 1, []),
        ("o/c", "stargazers", "2024-03-02", 1, [star(5, noon)]),
    )
    assert told(collect(second, scratch)) == {
        ("o/a", 2, "stars"): (2, 1, 0, 0), ("o/b", 2, "stars"): (1, 0, 0, 2), ("o/b", 3, "stars"): (1, 0, 0, 0), ("o/c", 2, "stars"): (1, 0, 0, 1),
    }
    history = sinks.read_latest(spark, f"{scratch}/star_history").collect()
    assert sorted((r.repo, r.id) for r in history) == [("o/a", 1), ("o/a", 1), ("o/a", 2), ("o/c", 5)]
    assert spark.read.parquet(f"{scratch}/stars").count() == 4 + 3


def test_an_empty_delivery(spark, scratch):
    assert collect(delivery(spark, ("o/a", "views", "2024-03-01", 1, None)).limit(0), scratch).count() == 0
