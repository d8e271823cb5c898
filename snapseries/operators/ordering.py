"""Order-dependent numbering that stays distributed when one key is hot.

Spark evaluates a window partition in one task.  Keyed running counts and
lags over raw events would therefore put a hot repository (a third of a
table) into a single task.  The helpers here split the work in two levels:
a fine bucket (one UTC day by default) is numbered inside its own window
partition, and the per-bucket totals - one row per key and day, bounded by
the calendar - carry the offsets between buckets.  The result equals one
window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapseries.functions.timecols import utc_midnight


def number_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out_col: str = "n",
    bucket: Column | None = None,
    upto: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... per key in ``order`` (the first order column is a time).

    Rows that tie on every order column still get different numbers; pass a
    unique tie-breaker as the last order column to make numbers stable.
    With ``upto``, only rows numbered up to ``upto`` are returned, and
    buckets that start past it are dropped before any row is numbered, so
    a key far beyond the cap costs its bucket counts, not a sort of all its
    rows.
    """
    bucket = utc_midnight(order[0]) if bucket is None else bucket
    b = df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = per_bucket.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(
                Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_cnt")
    if upto is not None:
        offsets = offsets.where(F.col("_offset") < upto)
    local = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c) for c in order]))
    numbered = (
        b.join(offsets, [*keys, "_bucket"], "inner")
        .withColumn(out_col, (F.col("_offset") + local).cast("long"))
        .drop("_bucket", "_offset")
    )
    return numbered if upto is None else numbered.where(F.col(out_col) <= upto)


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out_col: str = "prev",
    bucket: Column | None = None,
) -> DataFrame:
    """The ``value`` of the row just before each row per key in ``order``.

    Inside a bucket this is ``lag``; the first row of a bucket takes the last
    value of the nearest earlier bucket that has rows (null for the very
    first row of the key).  Rows must be distinct on ``order``.
    """
    bucket = utc_midnight(order[0]) if bucket is None else bucket
    b = df.withColumn("_bucket", bucket)
    ordered = [F.col(c) for c in order]
    local = b.withColumn("_lag", F.lag(value).over(Window.partitionBy(*keys, "_bucket").orderBy(*ordered))).withColumn(
        "_first", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*ordered)) == 1
    )
    last_of_bucket = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.col(value), F.struct(*ordered)).alias("_last")
    )
    carried = last_of_bucket.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket"))
    ).drop("_last")
    return (
        local.join(carried, [*keys, "_bucket"], "inner")
        .withColumn(out_col, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
        .drop("_bucket", "_lag", "_first", "_carry")
    )


def global_rank(df: DataFrame, order: Sequence[Column], out_col: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in a total order without a single-task window.

    The rows are range-partitioned and sorted, materialised once with a
    reliable checkpoint (so partition contents are fixed), numbered inside
    each partition, and shifted by the row counts of the earlier partitions.
    The offset table has one row per partition, a proven small bound, and is
    broadcast.
    """
    ordered = df.orderBy(*order).checkpoint()
    with_pos = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_pid", F.shiftright(F.col("_mid"), 33)
    )
    counts = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).drop("_cnt")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33) + 1
    return (
        with_pos.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, (F.col("_offset") + local).cast("long"))
        .drop("_mid", "_pid", "_offset")
    )
