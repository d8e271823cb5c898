"""Folding traffic files and loading series files: every file and value is accounted for once."""

from __future__ import annotations

import re

import pytest
from snapseries.plans import folding
from snapseries.sources import sinks
from snapseries.sources.series_files import load_series, series_values
from tables_support import utc, write_table

HEAD = "time_iso8601,clones_total,clones_unique,views_total,views_unique"


def file(stamp: str, *lines: str, head: str = HEAD, end: str = "\n") -> dict:
    return {"path": f"o/r/{stamp}_views_clones_series_fragment.csv", "body": end.join([head, *lines]) + end}


def files() -> list[dict]:
    day = "2024-03-{:02} 00:00:00+00:00,{}"
    return [
        file("2024-03-05_230000", day.format(4, "1,1,5,2"), day.format(5, "2.0,,7,1"), end="\r\n"),
        file("2024-03-06_230000", day.format(5, "1,1,9,2"), day.format(5, "1,1,9,2"), "", day.format(6, "1,1,1,1")),
        file("2024-03-07_230000"),
        file("2024-03-08_230000", "1,2024-03-08 02:00:00+02:00,4,3,2", head="views_unique,time_iso8601,clones_total,clones_unique,views_total"),
        file("latest", day.format(5, "1,1,500,2")),
        file("2024-03-09_230000", "1,2", head="time_iso8601,views"),
        file("2024-03-10_230000", day.format(5, "1,1,500,2.5")),
        file("2024-03-11_230000", day.format(5, "1,1,500")),
        file("2024-03-12_230000", "soon,1,1,500,2"),
        file("2024-03-13_230000", day.format(5, "1,1,500,2"), day.format(14, "1,1,500,2")),
        {"path": "o/r/2024-03-05_230000_top_paths_snapshot.csv", "body": "url_path\n/x\n"},
    ]


def test_bad_files_can_stop_the_run(spark, scratch):
    prior = spark.createDataFrame([], "repo string, time timestamp, clones_total long, clones_unique long, views_total long, views_unique long")
    given = spark.createDataFrame([(f["path"], f["body"]) for f in files()], "path string, body string")
    with pytest.raises(folding.BadFilesError, match="6 bad files"):
        folding.fold_files(given, prior, f"{scratch}/store", on_error="fail")
    assert sinks.stored(spark, f"{scratch}/store/retired") is None and sinks.read_latest(spark, f"{scratch}/store/traffic") is None
    good = given.filter("path like '%-03-05%' or path like '%-03-07%'")
    folding.fold_files(good, prior, f"{scratch}/store", on_error="fail", retire=False)
    assert folding.fold_files(good, prior, f"{scratch}/store").count() == 2
    assert folding.fold_files(good, prior, f"{scratch}/store").count() == 0


def test_series_of_any_width_are_loaded(spark, scratch):
    wide = tuple(f"m{i}" for i in range(15))
    bodies = [
        ("stars", "stars_cumulative,time_iso8601\r\n2.0,2024-03-01 01:00:00+01:00\r\n\r\n,2024-03-02 00:00:00+00:00\r\n"),
        ("stars", "time_iso8601,stars\n2024-03-01 00:00:00+00:00,1\n"),
        ("forks", "time_iso8601,forks_cumulative\n" + "2024-03-01 00:00:00+00:00,7\n" * 2),
        ("wide", ",".join(("time_iso8601", *wide)) + "\n2024-03-01 00:00:00+00:00," + ",".join(map(str, range(15)))),
        ("odd", "time_iso8601\n"),
    ]
    given = spark.createDataFrame([(f"{i}.csv", "o/r", series, body) for i, (series, body) in enumerate(bodies)], "path string, repo string, series string, body string")
    series = {"stars": ("stars_cumulative",), "forks": ("forks_cumulative",), "wide": wide}
    values, wrong = load_series(given, scratch + "/tables", series)
    got = sorted((r.series, r.metric, utc(r.time).day, r.value) for r in values.collect() if r.series != "wide")
    assert sorted(got, key=str) == [("forks", "forks_cumulative", 1, 7)] * 2 + [("stars", "stars_cumulative", 1, 2), ("stars", "stars_cumulative", 2, None)]
    assert {(r.metric, r.value) for r in values.filter("series = 'wide'").collect()} == {(f"m{i}", i) for i in range(15)}
    assert sorted(r.path for r in wrong.collect()) == ["1.csv", "4.csv"]


def test_a_line_does_not_carry_its_file(spark):
    given = spark.createDataFrame([("o/a", "stars", "time_iso8601,stars_cumulative\n")], "repo string, series string, body string")
    plan = series_values(given)._jdf.queryExecution().executedPlan().toString()
    carried = re.findall(r"\[([^\[\]]*)\], false, \[at#\d+, line#\d+\]", plan)
    assert len(carried) == 1 and "body" not in carried[0]
