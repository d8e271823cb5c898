"""Repository name checks and per-repository defect counts on built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapseries.operators import quality as qa


def test_repo_names_need_one_slash_text_on_both_sides_and_no_white_space(spark):
    # Made-up names covering the ways a name can be malformed.
    names = ["o/r", "O/r.x-1_2", "o/r/x", "/r", "o/", "or", " o/r", "o/r ", "o/\tr", "o/ r", "o　/r", "ü/模块"]
    df = spark.createDataFrame([(n,) for n in names], "repo string")
    parts = qa.validate_repo(F.col("repo"))
    got = {r["repo"]: (r["valid"], r["owner"], r["name"])
           for r in df.select("repo", parts["valid"].alias("valid"), parts["owner"].alias("owner"), parts["name"].alias("name")).collect()}
    assert got["o/r"] == (True, "o", "r")
    assert got["O/r.x-1_2"] == (True, "O", "r.x-1_2")
    assert got["ü/模块"] == (True, "ü", "模块")
    for bad in ["o/r/x", "/r", "o/", "or", " o/r", "o/r ", "o/\tr", "o/ r", "o　/r"]:
        assert got[bad] == (False, None, None), bad


def test_row_counts_keep_every_table_and_zero_fill(spark):
    a = spark.createDataFrame([("o/a",), ("o/a",), ("o/b",)], "repo string")
    b = spark.createDataFrame([("o/c",)], "repo string")
    got = {r["repo"]: (r["x"], r["y"]) for r in qa.row_counts({"x": a, "y": b}).collect()}
    assert got == {"o/a": (2, 0), "o/b": (1, 0), "o/c": (0, 1)}


def test_repeated_rows_are_rows_minus_distinct_rows(spark):
    df = spark.createDataFrame([("o/a", 1), ("o/a", 1), ("o/a", 2), ("o/b", 3)], "repo string, v int")
    assert {r["repo"]: r["repeated_rows"] for r in qa.repeated_rows(df).collect()} == {"o/a": 1, "o/b": 0}
