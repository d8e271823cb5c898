"""Daily maxima maintained by a streaming aggregation.

A stateful ``groupBy(key, day).agg(max)`` runs in update mode: each batch
emits the keys whose maximum changed and appends them to plain Parquet files
by month.  Maxima only grow, so a reader takes the maximum per key.  The
state and the stream's offsets live in the checkpoint, so a stop and restart
neither loses nor double-counts input.  By default there is no watermark, so
no row is dropped for lateness; a lateness bound can be set to free the state
of closed days.  Repeated rows leave a maximum unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.functions.timecols import utc_midnight
from snapseries.session import prepare, run_folder
from snapseries.sources import sinks
from snapseries.streaming.common import append, run_available, table_stream


def maintain_daily_max(
    spark: SparkSession,
    stream: DataFrame,
    keys: list[str],
    time_col: str,
    values: dict[str, str],
    store: str,
    checkpoint: str,
    stop_after_batches: int | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Keep per (keys, UTC day of ``time_col``) the maximum of each value column.

    ``values`` maps input columns to output names.  Returns the latest table.
    Without ``lateness`` every row counts, however late, and the state
    keeps every day.  With ``lateness`` (for example ``"3 days"``) a
    watermark trails the newest time by that much: rows within the bound
    always count, a day's state is freed once the watermark passes it, and
    rows for such a day arriving later are dropped.  Memory then stays
    bounded on an endless stream at the price of ignoring very late data.
    """
    maxima = [F.max(src).alias(out) for src, out in values.items()]
    if lateness is None:
        daily = stream.groupBy(*keys, utc_midnight(time_col).alias("time")).agg(*maxima)
    else:
        # Day windows are aligned to the epoch, so each starts at UTC midnight.
        daily = (
            stream.withWatermark(time_col, lateness)
            .groupBy(*keys, F.window(time_col, "1 day").alias("_day"))
            .agg(*maxima)
            .select(*keys, F.col("_day.start").alias("time"), *values.values())
        )

    run_available(
        daily, lambda batch, _: append(batch, store, "time"), checkpoint, output_mode="update", stop_after_batches=stop_after_batches
    )
    rows = sinks.stored(spark, store, daily.schema)
    if rows is None:
        return spark.createDataFrame([], daily.schema)
    return rows.groupBy(*keys, "time").agg(*[F.max(out).alias(out) for out in values.values()])


def stream_counter_daily_max(spark: SparkSession, root: str) -> DataFrame:
    """Each repository's daily maximum sampled star total, kept by a stream."""
    prepare(spark)
    run = run_folder(spark, "stream_counter_daily_max")
    out = maintain_daily_max(
        spark,
        table_stream(spark, root, "star_samples"),
        ["repo"],
        "sampled_at",
        {"stargazers_count": "stars"},
        f"{run}/daily",
        f"{run}/checkpoint",
    )
    return out.select("repo", "time", "stars")


def stream_entity_daily_max(spark: SparkSession, root: str) -> DataFrame:
    """Each top-list entity's daily maximum counts, kept by a stream."""
    prepare(spark)
    run = run_folder(spark, "stream_entity_daily_max")
    out = maintain_daily_max(
        spark,
        table_stream(spark, root, "top_snapshots"),
        ["repo", "entity_type", "entity"],
        "snapshot_time",
        {"views_total": "views_total", "views_unique": "views_unique"},
        f"{run}/daily",
        f"{run}/checkpoint",
    )
    return out.select("repo", "entity_type", "entity", "time", "views_total", "views_unique")
