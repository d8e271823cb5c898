"""Snapshot files and landed payloads: odd layouts, bad bodies and round trips."""

from __future__ import annotations

import json
import os

from snapseries.sources import payloads as pl
from snapseries.sources.tables import SCHEMAS
from tables_support import ts, utc

FRAG = "time_iso8601,clones_total,clones_unique,views_total,views_unique"


def files(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["snapshot_files"])


def payload(pid, repo, kind, snap, body, page=1):
    return (pid, repo, kind, ts(snap), page, body)


def test_bad_bodies_are_listed_and_good_ones_flattened(spark):
    views = {"count": 9, "uniques": 3, "views": [
        {"timestamp": "2024-03-02T00:00:00Z", "count": 4, "uniques": 1},
        {"timestamp": "2024-03-03T00:00:00Z", "count": 5, "uniques": 2}]}
    clones = {"count": 1, "uniques": 1, "clones": [
        {"timestamp": "2024-03-01T00:00:00Z", "count": 1, "uniques": 1},
        {"timestamp": "2024-03-02T00:00:00Z", "count": 2, "uniques": 1}]}
    rows = [
        payload(1, "o/a", "views", "2024-03-04 23:00", json.dumps(views)),
        payload(2, "o/a", "clones", "2024-03-04 23:00", json.dumps(clones)),
        # Made up for the test: an error object, a cut-off body and a null body.
        payload(3, "o/b", "views", "2024-03-04 23:00", '{"message": "API rate limit exceeded"}'),
        payload(4, "o/b", "clones", "2024-03-04 23:00", '{"count": 1, "clones": [{"timest'),
        payload(5, "o/b", "referrers", "2024-03-04 23:00", None),
        payload(6, "o/b", "paths", "2024-03-04 23:00", "[]"),
        payload(7, "o/b", "referrers", "2024-03-05 23:00", '[{"referrer": "Søk", "count": 3, "uniques": 2}]'),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["api_payloads"])
    assert sorted(r["payload_id"] for r in pl.bad_payloads(df).collect()) == [3, 4, 5]
    fr = sorted((utc(r["time"]), r["clones_total"], r["views_total"]) for r in pl.land_traffic(df).collect())
    assert fr == [(ts("2024-03-01"), 1, None), (ts("2024-03-02"), 2, 4), (ts("2024-03-03"), None, 5)]
    mm = sorted((utc(r["time"]), r["missing_from"]) for r in pl.coverage_mismatch(df).collect())
    assert mm == [(ts("2024-03-01"), "views"), (ts("2024-03-03"), "clones")]
    assert [(r["entity"], r["views_total"]) for r in pl.land_top_lists(df).collect()] == [("Søk", 3)]


def test_event_pages_number_by_time_page_and_position(spark):
    page1 = [{"starred_at": "2020-01-01T00:00:00Z", "user": {"login": "a", "id": 1}},
             {"starred_at": "2020-01-02T00:00:00Z", "user": {"login": "b", "id": 2}}]
    page2 = [{"starred_at": "2020-01-02T00:00:00Z", "user": {"login": None, "id": 3}}]
    rows = [
        payload(1, "o/a", "stargazers", "2024-01-01 00:00", json.dumps(page1), 1),
        payload(2, "o/a", "stargazers", "2024-01-01 00:00", json.dumps(page2), 2),
        payload(3, "o/a", "stargazers", "2023-01-01 00:00", None, 1),
        payload(4, "o/b", "stargazers", "2024-01-01 00:00", json.dumps(page1), 1),
        payload(5, "o/b", "stargazers", "2024-01-01 00:00", "not json", 2),
    ]
    df = spark.createDataFrame(rows, SCHEMAS["api_payloads"])
    got, bad = pl.land_event_history(df, "stargazers", cap=2)
    assert sorted((r["repo"], r["n"], r["item_id"]) for r in got.collect()) == [("o/a", 1, 1), ("o/a", 2, 2)]
    assert [r["repo"] for r in bad.collect()] == ["o/b"]
