"""Land one delivery of API responses for the whole fleet and account for every item of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.session import prepare, run_folder
from snapseries.sources import sinks
from snapseries.sources.payloads import ISO_PATTERN
from snapseries.sources.tables import METRICS, Tables

#: By kind of response: its dataset, the place of its list, and the field without which an item is skipped.
KINDS = {
    "views": ("traffic", "$.views", "$.timestamp"),
    "clones": ("traffic", "$.clones", "$.timestamp"),
    "referrers": ("referrers", "$", "$.referrer"),
    "paths": ("paths", "$", "$.path"),
    "stargazers": ("stars", "$", "$.starred_at"),
    "forks": ("forks", "$", "$.created_at"),
}
LISTS = ("referrers", "paths")
LISTINGS = ("stars", "forks")


def by_kind(value) -> Column:
    """``value(kind)`` of the row's own kind."""
    chosen = F.lit(None)
    for kind in KINDS:
        chosen = F.when(F.col("kind") == kind, value(kind)).otherwise(chosen)
    return chosen


def items(payloads: DataFrame) -> DataFrame:
    """One row per item of each response, with what it says; a bad or empty response has one row without an item."""
    body = payloads.filter(F.col("kind").isin(*KINDS)).withColumn("json", F.try_parse_json("body"))
    listed = by_kind(lambda kind: F.try_variant_get("json", KINDS[kind][1], "array<variant>"))
    each = body.withColumn("items", listed).select(
        "payload_id", "repo", "snapshot_time", "kind", "page", F.col("items").isNull().alias("bad"),
        F.posexplode_outer("items").alias("position", "item"),
    )
    get = lambda path, kind="string": F.try_variant_get("item", path, kind)
    key = by_kind(lambda kind: get(KINDS[kind][2]))
    named = F.col("dataset").isin(*LISTS)
    return each.withColumns({"dataset": by_kind(lambda kind: F.lit(KINDS[kind][0])), "key": key}).select(
        "payload_id", "repo", "snapshot_time", "dataset", "kind", "page", "bad", "position",
        F.when(named, F.col("key")).alias("name"),
        F.when(~named, F.try_to_timestamp("key", F.lit(ISO_PATTERN))).alias("time"),
        get("$.count", "long").alias("total"), get("$.uniques", "long").alias("unique"),
        F.coalesce(get("$.user.id", "long"), get("$.id", "long")).alias("id"),
        F.coalesce(get("$.user.login"), get("$.owner.login")).alias("login"),
    ).withColumn("usable", F.coalesce("name", F.col("time").cast("string")).isNotNull())


def receipts(landed: DataFrame) -> DataFrame:
    """Per repository, snapshot and dataset: responses, bad ones, items skipped and rows to write."""
    key = ["repo", "snapshot_time", "dataset"]
    counts = landed.groupBy(*key).agg(
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("payloads"), F.count_if("bad").alias("bad_payloads"),
        F.count_if(F.col("position").isNotNull() & ~F.col("usable")).alias("skipped"), F.count_if("usable").alias("usable"),
    )
    days = landed.filter("dataset = 'traffic' and usable").groupBy(*key).agg(F.count_distinct("time").alias("days"))
    rows = (
        F.when(F.col("dataset") == "traffic", F.coalesce("days", F.lit(0)))
        .when(F.col("dataset").isin(*LISTINGS) & (F.col("bad_payloads") > 0), 0).otherwise(F.col("usable"))
    )
    return counts.join(days, key, "left").select(*key, "payloads", "bad_payloads", "skipped", rows.cast("long").alias("rows"))


def replace_listings(rows: DataFrame, listings: DataFrame, store: str) -> None:
    """Publish a version of ``store`` in which each repository of ``listings`` (repo, snapshot_time) has that listing alone.

    An empty listing empties the repository's history.
    """
    current = sinks.read_latest(rows.sparkSession, store)
    new = rows.join(listings, ["repo", "snapshot_time"], "left_semi")
    if current is not None:
        new = current.join(listings, "repo", "left_anti").unionByName(new)
    sinks.publish(new, store, replaces=True)


def collect(payloads: DataFrame, out: str) -> DataFrame:
    """Write every dataset of one delivery below ``out`` and return its receipts.

    ``traffic``, ``referrers``, ``paths``, ``stars`` and ``forks`` grow by
    time-stamped snapshots; a dataset without rows is not written.
    ``star_history`` and ``fork_history`` hold each repository's latest
    complete listing, so a listing with a bad page leaves them as they were.
    ``bad_payloads`` lists responses that are null, cut off or of another
    shape.  Responses are parsed once.
    """
    spark = payloads.sparkSession
    staged = run_folder(spark, "delivery")
    items(payloads).write.partitionBy("dataset").parquet(staged)
    landed = sinks.stored(spark, staged)
    landed = items(payloads) if landed is None else landed
    found = receipts(landed).checkpoint()
    landed.filter("bad").select("payload_id", "repo", "snapshot_time", "kind", "page").write.mode("append").parquet(f"{out}/bad_payloads")

    usable = landed.filter("usable")
    count = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    traffic = usable.filter("dataset = 'traffic'").groupBy("repo", "snapshot_time", "time").agg(
        *[count(m.split("_")[0], m.split("_")[1]).alias(m) for m in METRICS]
    )
    sinks.append_snapshot(traffic, out, "traffic")
    for dataset in LISTS:
        own = usable.filter(F.col("dataset") == dataset)
        sinks.append_snapshot(own.select("repo", "snapshot_time", "name", F.col("total").alias("views_total"), F.col("unique").alias("views_unique")), out, dataset)
    for dataset, history in zip(LISTINGS, ("star_history", "fork_history")):
        complete = found.filter((F.col("dataset") == dataset) & (F.col("bad_payloads") == 0))
        rows = usable.filter(F.col("dataset") == dataset).select("repo", "snapshot_time", "time", "id", "login", "page", "position")
        sinks.append_snapshot(rows.join(complete, ["repo", "snapshot_time"], "left_semi"), out, dataset)
        latest = complete.groupBy("repo").agg(F.max("snapshot_time").alias("snapshot_time"))
        replace_listings(rows, latest, f"{out}/{history}")
    return found


def collection_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land all responses and say, per repository, snapshot and dataset, what was written of them."""
    return collect(Tables(prepare(spark), root).api_payloads, out or run_folder(spark, "collection_run"))
