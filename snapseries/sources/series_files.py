"""Stored series files: CSV texts with a time column and any number of counts.

Every value is read into a row of its own, named by its column, so one reader
serves all series and none limits the number of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapseries.sources.snapshot_files import SERIES_TIME, SERIES_TIME_PATTERN, file_lines, header_fields, line_cells
from snapseries.sources.tables import METRICS

#: Value columns of each series.
SERIES = {
    "traffic": METRICS,
    "stars": ("stars_cumulative",),
    "star_samples": ("stargazers_cumulative_snapshot",),
    "forks": ("forks_cumulative",),
}


def wrong_columns(files: DataFrame, series: dict[str, tuple[str, ...]] = SERIES) -> DataFrame:
    """Files whose column names are not the time and the values of their series, in any order."""
    declared = F.create_map(*[
        part for name, columns in series.items() for part in (F.lit(name), F.array(*map(F.lit, sorted((SERIES_TIME, *columns)))))
    ])
    right = F.array_sort(header_fields()) == F.try_element_at(declared, F.col("series"))
    return files.filter(~F.coalesce(right, F.lit(False))).select("path", "repo", "series", header_fields().alias("columns"))


def series_values(files: DataFrame) -> DataFrame:
    """One row (repo, series, time, metric, value) per data line and value column of ``files`` (repo, series, body).

    Column order, blank lines and the kind of line break don't matter.
    Times with another offset are converted, ``2.0`` reads as 2, and an
    empty cell gives a null.  Repeated lines are kept.
    """
    text = F.regexp_replace("line", "\r$", "")
    cells = (
        file_lines(files, header_fields(), ("repo", "series"))
        .filter((F.col("at") > 0) & (F.trim(text) != ""))
        .select("repo", "series", F.map_from_arrays("names", F.slice(line_cells(text), F.lit(1), F.size("names"))).alias("cells"))
    )
    time = F.try_to_timestamp(F.trim(F.col("cells")[SERIES_TIME]), F.lit(SERIES_TIME_PATTERN))
    return (
        cells.select("repo", "series", time.alias("time"), F.explode(F.map_filter("cells", lambda name, _: name != SERIES_TIME)).alias("metric", "value"))
        .withColumn("value", F.trim("value").try_cast("decimal(38,6)").cast("long"))
    )


def load_series(files: DataFrame, store: str, series: dict[str, tuple[str, ...]] = SERIES) -> tuple[DataFrame, DataFrame]:
    """Store the values of all files and list those with wrong columns, which give none.

    ``files`` has path, repo, series and body.  Each series becomes a table
    of its own, ``<store>/values/series=<name>``.  Returns the stored values
    and the list, ``<store>/wrong_columns``.
    """
    spark = files.sparkSession
    wrong_columns(files, series).write.parquet(f"{store}/wrong_columns")
    wrong = spark.read.parquet(f"{store}/wrong_columns")
    values = series_values(files.join(wrong.select("path"), "path", "left_anti"))
    values.write.partitionBy("series").parquet(f"{store}/values")
    return spark.read.schema(values.schema).parquet(f"{store}/values").select(*values.columns), wrong
