"""Per-repository figures over the reconciled series: totals, ranges, flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapseries.sources.tables import METRICS

KEYS = ("repo",)


def traffic_totals(traffic: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """All-time sums of each daily metric, and the number of days.

    "Unique" totals are sums of daily uniques, not distinct visitors.
    """
    return traffic.groupBy(*keys).agg(
        *[F.sum(m).cast("long").alias(m) for m in METRICS], F.count(F.lit(1)).alias("days")
    )


def leaderboard(totals: DataFrame, by: str = "views_unique", keys: Sequence[str] = KEYS) -> DataFrame:
    """Rank every repository of the fleet by one total, ties by name.

    A global ordering needs one ordered pass; the input has one row per
    repository, so this is a small sort after the aggregate.
    """
    w = Window.orderBy(F.col(by).desc(), *[F.col(k).asc() for k in keys])
    return totals.select(*keys, F.row_number().over(w).cast("long").alias("rank"), by, "clones_unique")


def range_profile(
    traffic: DataFrame,
    threshold: int = 100,
    metrics: Sequence[str] = METRICS,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Spike profile per metric: min, max, ``1.1 * max`` and the axis scale.

    The scale is ``symlog`` when the range exceeds ``threshold`` (a range of
    exactly ``threshold`` stays ``linear``).
    """
    long_form = traffic.unpivot(list(keys), list(metrics), "metric", "value")
    return (
        long_form.groupBy(*keys, "metric")
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .withColumn("padded_max", F.col("max_value").cast("double") * F.lit(1.1))
        .withColumn(
            "scale",
            F.when(F.col("max_value") - F.col("min_value") > threshold, F.lit("symlog")).otherwise(F.lit("linear")),
        )
    )


def extent(series: DataFrame, time_col: str = "time", keys: Sequence[str] = KEYS) -> DataFrame:
    """Least and greatest time per key."""
    return series.groupBy(*keys).agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"))


def time_extent(named_series: dict[str, DataFrame], keys: Sequence[str] = KEYS) -> DataFrame:
    """Earliest and latest date over several series, and how many are non-empty.

    Each series contributes its per-key extent (a partial aggregate), so the
    union that is grouped holds one row per key and series.
    """
    return time_extent_of({name: extent(df, keys=keys) for name, df in named_series.items()}, keys)


def time_extent_of(named_extents: dict[str, DataFrame], keys: Sequence[str] = KEYS) -> DataFrame:
    """:func:`time_extent` from per-key extents (keys, first, last), one row per key and series."""
    parts = [df.withColumn("series_name", F.lit(name)) for name, df in named_extents.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(
        F.to_date(F.min("first")).alias("first_date"),
        F.to_date(F.max("last")).alias("last_date"),
        F.count_distinct("series_name").cast("int").alias("series"),
    )


def starts_before(growth: DataFrame, traffic: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Whether growth history (stars or forks) starts strictly before traffic.

    ``growth`` and ``traffic`` carry a ``time`` column.  Null when either
    side is empty for the key.
    """
    g = growth.groupBy(*keys).agg(F.min("time").alias("growth_start"))
    t = traffic.groupBy(*keys).agg(F.min("time").alias("traffic_start"))
    return g.join(t, list(keys), "full").select(
        *keys,
        "growth_start",
        "traffic_start",
        (F.col("growth_start") < F.col("traffic_start")).alias("flag"),
    )
