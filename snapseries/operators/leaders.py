"""Leaders of the top-referrer and top-path lists, as ranked daily series.

Each snapshot lists up to ten entities with their trailing 14-day counts.
An entity absent from a list is **unknown**, not zero, so the daily grid of
the leaders keeps nulls.  Keys are ``(repo, entity_type)``.

Plans: raw list rows are first shuffled by entity and UTC day and reduced to
one row each.  Those daily rows are then shuffled **once** by ``repo``; every later step - merging shortened path names, peaks, ranks, the
leader grid, the cell-count gate and the 5-day thinning - is a window or an
aggregate whose keys start with ``repo``, so Spark runs them on that one
partitioning without further exchanges or joins.  A repository's daily
rows are bounded by list length times days, however much traffic it has,
so a hot repository stays a modest task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapseries.functions.timecols import MICROS_PER_DAY, end_anchored_label, utc_midnight

KEYS = ("repo", "entity_type")
LEADERS = 7
LABEL_LEADERS = 15
GRID_CELL_GATE = 3000
THIN_DAYS = 5
RATE_DAYS = 14


def common_prefix(paths: DataFrame, keys: Sequence[str] = ("repo",)) -> DataFrame:
    """Longest character-wise prefix shared by every ``entity`` per key.

    The common prefix of a set of strings is the common prefix of its least
    and greatest member, so two partial aggregates (min, max) suffice.
    Characters are compared one by one; path segments play no role.
    """
    mm = paths.groupBy(*keys).agg(F.min("entity").alias("_lo"), F.max("entity").alias("_hi"))
    return mm.select(*keys, shared_start("_lo", "_hi").alias("prefix"))


def shared_start(lo: str, hi: str) -> Column:
    """The characters that the columns ``lo`` and ``hi`` both start with."""
    n = F.least(F.length(lo), F.length(hi))
    mismatch = F.array_min(
        F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.substring(lo, i, 1) != F.substring(hi, i, 1),
        )
    )
    prefix_len = F.coalesce(mismatch - 1, n)
    return F.when(n == 0, F.lit("")).otherwise(F.substring(lo, F.lit(1), prefix_len))


def entity_daily_max(top: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per entity and UTC day of snapshot_time with both maxima.

    Rows are shuffled before they are grouped.  Few share an entity and a day,
    so grouping them where they are read would hold nearly all rows of a file
    in one task, and its tasks are not merged for the same reason.
    """
    by_day = [*keys, "entity", "time"]
    rows = top.select(*keys, "entity", utc_midnight("snapshot_time").alias("time"), "views_total", "views_unique")
    return rows.repartition(shuffle_tasks(top), *by_day).groupBy(*by_day).agg(
        F.max("views_total").alias("views_total"), F.max("views_unique").alias("views_unique")
    )


def shuffle_tasks(df: DataFrame) -> int:
    """The session's number of shuffle partitions; a shuffle that asks for it keeps all its tasks."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def entity_peak(top: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """All-time peak of views_unique per entity, and the days it appears on."""
    return top.groupBy(*keys, "entity").agg(
        F.max("views_unique").alias("peak"),
        F.count_distinct(utc_midnight("snapshot_time")).alias("days"),
    )


def distinct_entities(top: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every entity ever seen, with first and last sighting and snapshot count."""
    return top.groupBy(*keys, "entity").agg(
        F.min("snapshot_time").alias("first_seen"),
        F.max("snapshot_time").alias("last_seen"),
        F.count_distinct("snapshot_time").alias("snapshots"),
    )


def strip_path_prefix(daily: DataFrame) -> DataFrame:
    """Remove each repository's common path prefix from path entities.

    An empty remainder becomes ``/``.  Referrers are left as they are.  The
    prefix is taken over every distinct path value ever seen.  Names that
    become equal (``/o/r`` and ``/o/r/``) are merged by :func:`named_daily`.
    """
    w = Window.partitionBy(*KEYS)
    least = (F.col("entity_type") == "path") & (F.col("entity") == F.col("_lo"))
    known = daily.withColumns({"_lo": F.min("entity").over(w), "_hi": F.max("entity").over(w)}).withColumn(
        "_shared", F.max(F.when(least, F.length(shared_start("_lo", "_hi")))).over(w)
    )
    rest = F.expr("substring(entity, _shared + 1)")
    stripped = F.when(F.col("entity_type") != "path", F.col("entity")).when(rest == "", F.lit("/")).otherwise(rest)
    return known.withColumn("entity", stripped).drop("_lo", "_hi", "_shared")


def named_daily(top: DataFrame) -> DataFrame:
    """Daily maxima per entity under its display name, partitioned by ``repo``.

    Rows are aggregated per (entity, UTC day) first, so the shuffle by
    ``repo`` moves daily rows, not raw snapshot rows.  Its tasks are not
    merged, since every later step sorts or groups what a task received.
    Path prefixes are found after that shuffle: a join by ``repo`` before it
    would take its place, and the tasks of a join may be merged.
    """
    return (
        strip_path_prefix(entity_daily_max(top).repartition(shuffle_tasks(top), "repo"))
        .groupBy(*KEYS, "entity", "time")
        .agg(F.max("views_total").alias("views_total"), F.max("views_unique").alias("views_unique"))
    )


def ranked(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Add each entity's all-time peak of daily unique views and its rank.

    Ranks run from 1 by peak descending, ties by name ascending in binary
    order, so they are distinct and gapless.
    """
    w_entity = Window.partitionBy(*keys, "entity")
    w_key = Window.partitionBy(*keys).orderBy(F.col("peak").desc(), F.col("entity").asc())
    return daily.withColumn("peak", F.max("views_unique").over(w_entity)).withColumn(
        "rank", F.dense_rank().over(w_key).cast("int")
    )


def rank_entities(daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per entity with its peak and rank."""
    return ranked(daily, keys).groupBy(*keys, "entity").agg(F.max("peak").alias("peak"), F.min("rank").alias("rank"))


def leader_share(ranked_daily: DataFrame, n: int = LEADERS, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each of the ``n`` leaders' summed daily counts and share of all listed entities.

    ``views_unique_sum`` adds the leader's daily maxima of the 14-day unique
    count over its ``days`` with a value; ``share`` divides it by the same
    sum over every entity the key ever listed (null when that is 0 or
    unknown).  The key total is a window on the ranked rows' own
    partitioning, so no further shuffle is needed.
    """
    total = F.sum("views_unique").over(Window.partitionBy(*keys))
    led = ranked_daily.withColumn("_total", total).where(F.col("rank") <= n)
    sums = led.groupBy(*keys, "rank", "entity").agg(
        F.count("views_unique").alias("days"),
        F.coalesce(F.sum("views_unique"), F.lit(0)).cast("long").alias("views_unique_sum"),
        F.max("_total").alias("_total"),
    )
    share = F.try_divide(F.col("views_unique_sum").cast("double"), F.col("_total").cast("double"))
    return sums.select(*keys, "rank", "entity", "days", "views_unique_sum", share.alias("share"))


def top_entities(ranks: DataFrame, n: int = LEADERS) -> DataFrame:
    """The first ``n`` ranked entities per key."""
    return ranks.where(F.col("rank") <= n)


def leader_days(ranked_daily: DataFrame, n: int = LEADERS, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per key and day on which any of the ``n`` leaders has a value.

    ``leaders`` is the key's sorted array of (rank, entity), at most ``n``
    long; ``vals`` maps each leader with a value that day to it.
    """
    kept = ranked_daily.where(F.col("rank") <= n).withColumn(
        "leaders", F.array_sort(F.collect_set(F.struct("rank", "entity")).over(Window.partitionBy(*keys)))
    )
    return kept.groupBy(*keys, "time").agg(
        F.any_value("leaders").alias("leaders"),
        F.map_from_entries(F.collect_list(F.struct("entity", "views_unique"))).alias("vals"),
    )


def days_from_grid(grid: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The per-day form of a complete leader grid (keys, rank, entity, time, views_unique)."""
    return grid.groupBy(*keys, "time").agg(
        F.array_sort(F.collect_set(F.struct("rank", "entity"))).alias("leaders"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("views_unique").isNotNull(), F.struct("entity", "views_unique")))
        ).alias("vals"),
    )


def grid_from_days(days: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every leader on every day of ``days``; null where the leader has no value.

    Columns: keys, rank, entity, time, views_unique.
    """
    return days.select(*keys, "time", "vals", F.inline("leaders")).select(
        *keys, "rank", "entity", "time", F.try_element_at("vals", F.col("entity")).alias("views_unique")
    )


def leader_grid(ranked_daily: DataFrame, n: int = LEADERS, keys: Sequence[str] = KEYS) -> DataFrame:
    """The unthinned grid of the ``n`` leaders of each key."""
    return grid_from_days(leader_days(ranked_daily, n, keys), keys)


def gated_days(
    days: DataFrame, gate: int = GRID_CELL_GATE, width_days: int = THIN_DAYS, keys: Sequence[str] = KEYS
) -> DataFrame:
    """The grid of each key, thinned only when it has more than ``gate`` cells.

    A grid has every leader on every day, so its cell count (nulls
    included) is days times leaders.  A thinned grid has end-anchored
    ``width_days`` bins: per key, ``hi`` is the last grid day and
    ``label = hi - floor((hi - day) / w) * w``.  Every label from the first
    day's label to ``hi`` appears for every leader; the value is the one on
    the leader's latest day in the bin with a value, else null.

    Both forms come from one pass: each day goes to its label, and the last
    day of a thinned key also brings the labels of all its bins.
    """
    width = F.lit(width_days * MICROS_PER_DAY)
    w = Window.partitionBy(*keys)
    step = F.expr(f"make_dt_interval({width_days}, 0, 0, 0)")
    thin = F.col("_cells") > gate
    label = F.when(thin, end_anchored_label("time", "_hi", width)).otherwise(F.col("time"))
    all_labels = F.sequence(end_anchored_label("_lo", "_hi", width), F.col("_hi"), step)
    known = F.when(F.col("_label").eqNullSafe(F.col("_own")), F.struct("time", "vals"))
    bins = (
        days.withColumns({
            "_hi": F.max("time").over(w), "_lo": F.min("time").over(w), "_cells": F.count(F.lit(1)).over(w) * F.size("leaders"),
        })
        .select(
            *keys, "time", "vals", "leaders", thin.alias("_thin"), label.alias("_own"),
            F.explode(F.when(thin & (F.col("time") == F.col("_hi")), all_labels).otherwise(F.array(label))).alias("_label"),
        )
        .groupBy(*keys, "_thin", "_label")
        .agg(F.any_value("leaders").alias("leaders"), F.collect_list(known).alias("_known"))
    )
    values = F.transform("_known", lambda d: F.struct(d["time"], F.try_element_at(d["vals"], F.col("entity")).alias("value")))
    last = F.array_max(F.filter(values, lambda v: v["value"].isNotNull()))["value"]
    undated = F.col("_thin") & F.col("_label").isNull()
    return (
        bins.select(*keys, "_thin", "_label", "_known", F.inline("leaders"))
        .withColumn("_last", last)
        .where(~undated | F.col("_last").isNotNull())
        .select(*keys, "rank", "entity", F.col("_label").alias("time"), F.when(~undated, F.col("_last")).alias("views_unique"))
    )


def thin_days(days: DataFrame, width_days: int = THIN_DAYS, keys: Sequence[str] = KEYS) -> DataFrame:
    """:func:`gated_days` with every grid thinned, whatever its size."""
    return gated_days(days, 0, width_days, keys)


def thin_last(grid: DataFrame, days: int = THIN_DAYS, keys: Sequence[str] = KEYS) -> DataFrame:
    """:func:`thin_days` for a grid given in long form."""
    return thin_days(days_from_grid(grid, keys), days, keys)


def gated_thin(
    grid: DataFrame, gate: int = GRID_CELL_GATE, days: int = THIN_DAYS, keys: Sequence[str] = KEYS
) -> DataFrame:
    """:func:`gated_days` for a grid given in long form."""
    return gated_days(days_from_grid(grid, keys), gate, days, keys)


def with_daily_rate(df: DataFrame, days: int = RATE_DAYS) -> DataFrame:
    """A trailing ``days``-day count as a mean per day, unrounded."""
    return df.withColumn("views_unique_norm", F.col("views_unique").cast("double") / F.lit(float(days)))


def pivot_days(days: DataFrame, n: int = LEADERS, keys: Sequence[str] = KEYS) -> DataFrame:
    """Wide grid: one ``rank_k`` column per leader rank, plus the leader array.

    Columns are named by rank because names differ between repositories.
    """
    def cell(k: int):
        name = F.try_element_at(F.filter("leaders", lambda x: x["rank"] == k), F.lit(1))["entity"]
        return F.when(name.isNotNull(), F.try_element_at("vals", name)).alias(f"rank_{k}")

    return days.select(*keys, "time", "leaders", *[cell(k) for k in range(1, n + 1)])


def melt_wide(wide: DataFrame, n: int = LEADERS, keys: Sequence[str] = KEYS) -> DataFrame:
    """Wide grid back to long form, keeping null cells as unknown values.

    A row per rank up to the key's leader count; the leader's name comes
    from the wide row's leader array.
    """
    long_form = wide.unpivot(
        [*keys, "time", "leaders"], [f"rank_{k}" for k in range(1, n + 1)], "_rank_col", "views_unique"
    ).withColumn("rank", F.regexp_extract("_rank_col", r"(\d+)$", 1).cast("int"))
    leader = F.try_element_at(F.filter("leaders", lambda x: x["rank"] == F.col("rank")), F.lit(1))
    return long_form.where(F.col("rank") <= F.size("leaders")).select(
        *keys, "time", "rank", leader["entity"].alias("entity"), "views_unique"
    )


def ranked_label(ranks: DataFrame, n: int = LABEL_LEADERS, keys: Sequence[str] = KEYS) -> DataFrame:
    """One line per key: ``01: `name`, 02: `name`, ...`` for ranks 1 to ``n``."""
    entries = F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "entity"))),
        lambda x: F.format_string("%02d: `%s`", x["rank"], x["entity"]),
    )
    return ranks.where(F.col("rank") <= n).groupBy(*keys).agg(F.array_join(entries, ", ").alias("label"))
