"""Declared schemas of the landed tables and a loader that enforces them.

Every table is stored as Parquet under one root folder as
``<root>/<name>.parquet``.  Reading with an explicit schema keeps column
pruning and filter pushdown at the scan and fails early on drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()
_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


METRICS = ("clones_total", "clones_unique", "views_total", "views_unique")

SCHEMAS: dict[str, T.StructType] = {
    "repos": _schema(
        ("repo_id", _LONG), ("full_name", _STR), ("owner", _STR), ("created_at", _TS),
        ("description", _STR), ("archived", T.BooleanType()),
    ),
    "traffic_fragments": _schema(
        ("repo", _STR), ("snapshot_time", _TS), ("time", _TS),
        *[(m, _LONG) for m in METRICS], ("landed_at", _TS),
    ),
    "prior_traffic": _schema(("repo", _STR), ("time", _TS), *[(m, _LONG) for m in METRICS]),
    "top_snapshots": _schema(
        ("repo", _STR), ("entity_type", _STR), ("snapshot_time", _TS), ("entity", _STR),
        ("views_total", _LONG), ("views_unique", _LONG), ("landed_at", _TS),
    ),
    "star_events": _schema(
        ("repo", _STR), ("user_id", _LONG), ("user_login", _STR), ("starred_at", _TS),
        ("page", _INT), ("position", _INT), ("fetched_at", _TS),
    ),
    "fork_events": _schema(
        ("fork_id", _LONG), ("repo", _STR), ("owner_login", _STR), ("created_at", _TS),
        ("fetched_at", _TS),
    ),
    "star_samples": _schema(("repo", _STR), ("sampled_at", _TS), ("stargazers_count", _LONG)),
    "stored_star_daily": _schema(("repo", _STR), ("time", _TS), ("stars_cumulative", _LONG)),
    "api_payloads": _schema(
        ("payload_id", _LONG), ("repo", _STR), ("kind", _STR), ("snapshot_time", _TS),
        ("page", _INT), ("body", _STR),
    ),
    "snapshot_files": _schema(("path", _STR), ("body", _STR)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the landed tables of one root: ``Tables(spark, root).star_events``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return load(self.spark, self.root, name)
