"""Every past state of the daily traffic table, as versions of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapseries.operators.reconcile import good_fragments, zero_fill
from snapseries.sources.tables import METRICS


def traffic_versions(fragments: DataFrame, prior: DataFrame) -> DataFrame:
    """One row per repository, day and state of its metrics, with the landing that brought it and the one that ended it.

    Only a landing that raises a metric makes a version.  ``known_from`` is
    null for what the stored table held; fragment rows without a landing time
    count as held from the start too.  A day is seen by about as many
    snapshots as each covers days, which bounds the windows.
    """
    key = ["repo", "time"]
    landed = zero_fill(good_fragments(fragments)).unionByName(prior, allowMissingColumns=True)
    steps = landed.groupBy(*key, F.col("landed_at").alias("known_from")).agg(*[F.max(m).alias(m) for m in METRICS])
    order = Window.partitionBy(*key).orderBy(F.asc_nulls_first("known_from"))
    states = steps.withColumns({m: F.max(m).over(order) for m in METRICS})
    state = F.struct(*METRICS)
    changes = states.withColumn("before", F.lag(state).over(order)).filter(~F.col("before").eqNullSafe(state))
    return changes.select(
        *key, F.row_number().over(order).cast("long").alias("version"), "known_from",
        F.lead("known_from").over(order).alias("known_to"), *METRICS,
    )
