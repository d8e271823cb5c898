"""Input checks that return tables instead of stopping the run.

A single bad file or payload used to stop the whole daily job.  With a
fleet in one job that would cost every repository, so each check here
returns a violation table that callers can report or quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A repository name is owner/name: one slash, text on both sides, no white space.
_REPO_NAME = r"(?U)^[^/\s]+/[^/\s]+\z"


def repo_names(named: dict[str, DataFrame]) -> DataFrame:
    """Distinct repository strings of several tables (each given with a ``repo`` column)."""
    frames = [df.select(F.col("repo")) for df in named.values()]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.where(F.col("repo").isNotNull()).distinct()


def validate_repo(repo: Column) -> dict[str, Column]:
    """Validity of an ``owner/name`` string and its two parts (null when invalid)."""
    valid = repo.rlike(_REPO_NAME)
    return {
        "valid": valid,
        "owner": F.when(valid, F.split_part(repo, F.lit("/"), F.lit(1))),
        "name": F.when(valid, F.split_part(repo, F.lit("/"), F.lit(2))),
    }


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """Per repository, the number of rows naming it in each table (0 when none).

    The tables' ``repo`` columns are unioned with a table tag and counted
    by one aggregate with a conditional count per table.  Its partial
    aggregate runs in every scan task, so the single shuffle moves one row
    per repository and task, however many tables are counted.
    """
    frames = [df.select("repo", F.lit(i).alias("_t")) for i, df in enumerate(named.values())]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("repo").agg(*[F.count_if(F.col("_t") == i).alias(name) for i, name in enumerate(named)])


def repeated_rows(df: DataFrame) -> DataFrame:
    """Per repository: rows minus distinct rows.

    Each distinct row is counted once (grouped by all columns, so a hot
    repository spreads over many groups), then per repository the extra
    copies are summed - two aggregates and no join.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("repo").agg((F.sum(F.col("_copies") - F.lit(1))).cast("long").alias("repeated_rows"))
