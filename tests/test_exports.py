"""JSON exports parse back to exactly the series they export, in order."""

from __future__ import annotations

import datetime as dt
import json
import math

from snapseries.plans import growth, toplists
from tables_support import utc


def instant(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc)


def test_fork_series_json(spark, sf001):
    docs = {r["repo"]: json.loads(r["json"]) for r in growth.series_json(spark, sf001).collect()}
    rows = growth.fork_history_thinned(spark, sf001).collect()
    want: dict[str, list] = {}
    for r in rows:
        want.setdefault(r["repo"], []).append((utc(r["time"]), r["forks_cumulative"]))
    assert set(docs) == set(want)
    for repo, items in docs.items():
        assert [(instant(i["time"]), i["forks_cumulative"]) for i in items] == sorted(want[repo])


def test_growth_series_json_has_both_counters(spark, sf001):
    docs = {(r["repo"], r["counter"]): json.loads(r["json"]) for r in growth.growth_series_json(spark, sf001).collect()}
    stars = growth.star_history_thinned(spark, sf001).collect()
    want: dict[tuple, list] = {}
    for r in stars:
        want.setdefault((r["repo"], "stars"), []).append((utc(r["time"]), r["stars_cumulative"]))
    for r in growth.fork_history_thinned(spark, sf001).collect():
        want.setdefault((r["repo"], "forks"), []).append((utc(r["time"]), r["forks_cumulative"]))
    assert set(docs) == set(want)
    for key, items in docs.items():
        assert [(instant(i["time"]), i["value"]) for i in items] == sorted(want[key])


def test_top_series_json_keeps_nulls_and_order(spark, sf001):
    docs = {(r["repo"], r["entity_type"]): json.loads(r["json"]) for r in toplists.top_series_json(spark, sf001).collect()}
    want: dict[tuple, list] = {}
    for etype, fn in (("referrer", toplists.top_referrers), ("path", toplists.top_paths)):
        for r in fn(spark, sf001).collect():
            want.setdefault((r["repo"], etype), []).append(
                (utc(r["time"]), r["rank"], r["entity"], r["views_unique"], r["views_unique_norm"])
            )
    assert set(docs) == set(want)
    saw_null = False
    for key, items in docs.items():
        assert all(set(i) == {"time", "entity", "views_unique", "views_unique_norm"} for i in items)
        expected = sorted(want[key], key=lambda t: (t[0], t[1]))
        got = [(instant(i["time"]), i["entity"], i["views_unique"], i["views_unique_norm"]) for i in items]
        for (t, _, e, v, n), (gt, ge, gv, gn) in zip(expected, got):
            assert (t, e, v) == (gt, ge, gv)
            assert (n is None and gn is None) or math.isclose(n, gn, rel_tol=1e-12)
            saw_null = saw_null or gv is None
        assert len(got) == len(expected)
    assert saw_null
