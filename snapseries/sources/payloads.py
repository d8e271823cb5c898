"""Landed API responses (one row per call and page) flattened into tables.

Bodies are parsed once with ``try_parse_json`` into a VARIANT and then read
with ``try_variant_get`` into the typed list each kind expects.  A null
body, text cut off mid-way and an error object all come out as a null list,
which marks the payload as bad; an empty list is good and gives no rows.
Everything runs as column expressions and ``inline`` explodes, per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapseries.functions.timecols import whole_second
from snapseries.operators.ordering import number_in_order

# The list type each payload kind must hold, and where it sits in the body.
LIST_TYPES = {
    "views": ("$.views", "array<struct<timestamp string, count bigint, uniques bigint>>"),
    "clones": ("$.clones", "array<struct<timestamp string, count bigint, uniques bigint>>"),
    "referrers": ("$", "array<struct<referrer string, count bigint, uniques bigint>>"),
    "paths": ("$", "array<struct<path string, count bigint, uniques bigint>>"),
    "stargazers": ("$", "array<struct<starred_at string, user struct<login string, id bigint>>>"),
    "forks": ("$", "array<struct<created_at string, id bigint, owner struct<login string>>>"),
}

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def parsed_list(kind: str, body: str | Column = "body") -> Column:
    """The typed item list of a body of ``kind``; null when the body is bad."""
    path, type_ = LIST_TYPES[kind]
    b = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(F.try_parse_json(b), path, type_)


def with_items(payloads: DataFrame, kind: str) -> DataFrame:
    """Payloads of one kind with their parsed list in ``items`` (null when bad)."""
    return payloads.where(F.col("kind") == kind).withColumn("items", parsed_list(kind))


def bad_payloads(payloads: DataFrame, kinds: tuple[str, ...] = tuple(LIST_TYPES)) -> DataFrame:
    """Payloads whose body is null, not valid JSON, or of the wrong shape for its kind."""
    good = F.lit(None).cast("boolean")
    for k in kinds:
        good = F.when(F.col("kind") == k, parsed_list(k).isNotNull()).otherwise(good)
    return payloads.where(F.col("kind").isin(*kinds) & ~F.coalesce(good, F.lit(False))).select(
        "payload_id", "repo", "kind", "snapshot_time", "page"
    )


def _iso(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit(ISO_PATTERN))


def traffic_items(payloads: DataFrame, kind: str) -> DataFrame:
    """Items of good views or clones bodies: repo, snapshot_time, time, total, unique."""
    items = with_items(payloads, kind).where(F.col("items").isNotNull())
    exploded = items.select("repo", "snapshot_time", F.inline("items"))
    return exploded.select(
        "repo",
        "snapshot_time",
        _iso(F.col("timestamp")).alias("time"),
        F.col("count").alias(f"{kind}_total"),
        F.col("uniques").alias(f"{kind}_unique"),
    )


def land_traffic(payloads: DataFrame) -> DataFrame:
    """Time-stamped traffic fragments from landed views and clones bodies.

    One row per (repo, snapshot_time, day) reported by either feed; the
    side that lacks the day keeps nulls.  The two feeds are combined with a
    union and one keyed aggregate, which equals their full outer join on the
    day and also absorbs a body delivered twice.
    """
    views = traffic_items(payloads, "views")
    clones = traffic_items(payloads, "clones")
    both = views.unionByName(clones, allowMissingColumns=True)
    return both.groupBy("repo", "snapshot_time", "time").agg(
        *[F.max(c).alias(c) for c in ("clones_total", "clones_unique", "views_total", "views_unique")]
    )


def coverage_mismatch(payloads: DataFrame) -> DataFrame:
    """Days one traffic feed reports and the other lacks, per repo and snapshot.

    Only snapshots whose views and clones bodies are all good are compared.
    ``missing_from`` names the feed that lacks the day.
    """
    kinds = payloads.where(F.col("kind").isin("views", "clones"))
    status = kinds.groupBy("repo", "snapshot_time").agg(
        F.count_if(F.col("kind") == "views").alias("_v"),
        F.count_if(F.col("kind") == "clones").alias("_c"),
        F.count_if(
            F.when(F.col("kind") == "views", parsed_list("views").isNull()).otherwise(parsed_list("clones").isNull())
        ).alias("_bad"),
    )
    comparable = status.where((F.col("_v") > 0) & (F.col("_c") > 0) & (F.col("_bad") == 0)).select(
        "repo", "snapshot_time"
    )
    days = (
        traffic_items(payloads, "views").select("repo", "snapshot_time", "time", F.lit(1).alias("_in_v"), F.lit(0).alias("_in_c"))
        .unionByName(
            traffic_items(payloads, "clones").select("repo", "snapshot_time", "time", F.lit(0).alias("_in_v"), F.lit(1).alias("_in_c"))
        )
        .groupBy("repo", "snapshot_time", "time")
        .agg(F.max("_in_v").alias("_in_v"), F.max("_in_c").alias("_in_c"))
        .where(F.col("_in_v") != F.col("_in_c"))
    )
    return days.join(comparable, ["repo", "snapshot_time"], "left_semi").select(
        "repo",
        "snapshot_time",
        "time",
        F.when(F.col("_in_c") == 1, F.lit("views")).otherwise(F.lit("clones")).alias("missing_from"),
    )


def land_top_lists(payloads: DataFrame) -> DataFrame:
    """Top-list snapshot rows from landed referrer and path bodies (title dropped)."""
    parts = []
    for kind, entity_type, field in (("referrers", "referrer", "referrer"), ("paths", "path", "path")):
        items = with_items(payloads, kind).where(F.col("items").isNotNull())
        parts.append(
            items.select("repo", "snapshot_time", F.inline("items")).select(
                "repo",
                F.lit(entity_type).alias("entity_type"),
                "snapshot_time",
                F.col(field).alias("entity"),
                F.col("count").alias("views_total"),
                F.col("uniques").alias("views_unique"),
            )
        )
    return parts[0].unionByName(parts[1])


def _latest_listing(payloads: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Pages of each repo's latest snapshot of ``kind`` and the repos with a bad page.

    Returns ``(good_pages, bad_repos)``; a repo with any bad page among its
    latest pages gives no good pages.
    """
    pages = with_items(payloads, kind)
    latest = pages.groupBy("repo").agg(F.max("snapshot_time").alias("snapshot_time"))
    current = pages.join(latest, ["repo", "snapshot_time"], "left_semi")
    bad_repos = current.where(F.col("items").isNull()).select("repo").distinct()
    good = current.join(bad_repos, "repo", "left_anti")
    return good, bad_repos


def land_event_history(payloads: DataFrame, kind: str, cap: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Running counts from the latest stargazer or fork listing of each repo.

    Items are ordered by their time (UTC; stars cut to whole seconds), then
    page, then position in the page, and numbered from 1, so equal times
    get different counts.  ``cap`` keeps only the first ``cap`` items.
    Returns ``(rows, bad_repos)`` with rows ``(repo, time, n, item_id)``.
    """
    good, bad_repos = _latest_listing(payloads, kind)
    exploded = good.select("repo", "page", F.posexplode("items").alias("position", "item"))
    if kind == "stargazers":
        time_col = whole_second(_iso(F.col("item.starred_at")))
        item_id = F.col("item.user.id")
    else:
        time_col = _iso(F.col("item.created_at"))
        item_id = F.col("item.id")
    events = exploded.select("repo", time_col.alias("time"), "page", "position", item_id.alias("item_id"))
    numbered = number_in_order(events, ["repo"], ["time", "page", "position"], "n", upto=cap)
    return numbered.select("repo", "time", "n", "item_id"), bad_repos
