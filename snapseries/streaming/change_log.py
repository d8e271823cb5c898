"""A change-only log of sampled star totals, kept as samples stream in.

Spark keeps the distinct samples of each repository and month as state.  When
a batch brings samples of a month, in whatever order, the month's own log is
made anew and appended: its first sample and each that differs from the one
before.  A reader applies the same rule once more to all appended rows.  That
drops the first samples that repeat the month before and rows that a late
sample has overtaken, so nothing appended ever has to be replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snapseries.operators.counters import change_only_log
from snapseries.session import prepare, run_folder
from snapseries.sources import sinks
from snapseries.streaming.common import append, run_available, table_stream

LOG_COLS = ["repo", "sampled_at", "stargazers_count"]
SAMPLE = ["micros", "count"]


def month_log(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a month's new samples to its state and return its changes."""
    known = [pd.DataFrame(dict(zip(SAMPLE, state.get)))] if state.exists else []
    samples = pd.concat([*known, *(frame[SAMPLE] for frame in frames)]).drop_duplicates().sort_values(SAMPLE)
    state.update(tuple(samples[column].tolist() for column in SAMPLE))
    changes = samples[samples["count"] != samples["count"].shift()]
    yield changes.assign(repo=key[0], dated=key[1] is not None)


def maintain_change_log(
    spark: SparkSession,
    samples: DataFrame,
    store: str,
    checkpoint: str,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Keep the changes of a sample stream below ``store`` and return the log.

    The log equals the batch rule over all samples for any arrival order and
    batch cuts, and across restarts.  A sample without a time comes first.
    """
    by_month = samples.select(
        "repo", F.date_format("sampled_at", "yyyy-MM").alias("month"),
        F.coalesce(F.unix_micros("sampled_at"), F.lit(0)).alias("micros"), F.col("stargazers_count").alias("count"),
    ).groupBy("repo", "month")
    changes = by_month.applyInPandasWithState(
        month_log, "micros long, count long, repo string, dated boolean", "micros array<long>, count array<long>",
        "update", GroupStateTimeout.NoTimeout,
    ).select("repo", F.when(F.col("dated"), F.timestamp_micros("micros")).alias("sampled_at"), F.col("count").alias("stargazers_count"))
    run_available(
        changes, lambda batch, _: append(batch, store, "sampled_at"), checkpoint, output_mode="update", stop_after_batches=stop_after_batches
    )
    rows = sinks.stored(spark, store, changes.schema)
    return spark.createDataFrame([], changes.schema) if rows is None else change_only_log(rows).select(*LOG_COLS)


def stream_star_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Run the sample stream over the landed table and return the change-only log."""
    run = run_folder(prepare(spark), "stream_star_change_log")
    return maintain_change_log(spark, table_stream(spark, root, "star_samples"), f"{run}/changes", f"{run}/checkpoint")
