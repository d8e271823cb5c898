"""Fold pending traffic files into the stored daily table and retire exactly those folded.

Files are never touched.  A file is retired by listing it, and later runs skip
every listed one; whoever owns the files may then delete or archive them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.operators.reconcile import merge_aggregate
from snapseries.session import prepare, run_folder
from snapseries.sources import sinks
from snapseries.sources import snapshot_files as sf
from snapseries.sources.tables import METRICS, Tables


class BadFilesError(ValueError):
    """Raised when bad files are to stop a run; nothing has been written then."""


def judge_files(files: DataFrame) -> DataFrame:
    """Each traffic file with its repo, data rows and the first reason against it, or null.

    ``no_stamp``: no time in its name.  ``columns``: other columns than a
    traffic file has, unless it has no data.  ``values``: a line that is not
    a time with four whole numbers or empty cells.  ``future``: a time later
    than the snapshot.
    """
    names = sf.header_fields()
    lines = F.filter(
        F.transform(F.slice(F.split("body", "\n"), F.lit(2), F.lit(1 << 30)), lambda line: F.regexp_replace(line, "\r$", "")),
        lambda line: F.trim(line) != "",
    )

    def row(line: Column) -> Column:
        cells = sf.line_cells(line)
        cell = lambda name: F.trim(F.try_element_at(cells, F.array_position("names", name).cast("int")))
        time = F.try_to_timestamp(cell("time_iso8601"), F.lit(sf.SERIES_TIME_PATTERN))
        counts = {m: F.when(cell(m).rlike(r"^\d+(\.0*)?$"), cell(m).try_cast("decimal(38,6)").try_cast("long")) for m in METRICS}
        read = time.isNotNull() & (F.size(cells) == F.size("names"))
        for m, count in counts.items():
            read &= count.isNotNull() | (F.coalesce(cell(m), F.lit("")) == "")
        return F.struct(time.alias("time"), *[count.alias(m) for m, count in counts.items()], read.alias("read"))

    named = (
        sf.with_snapshot_time(files).filter(sf.file_name().endswith(f"_{sf.FRAGMENT}.csv"))
        .select("path", "repo", "snapshot_time", names.alias("names"), lines.alias("lines"))
    )
    right = F.array_sort("names") == F.array(*map(F.lit, sorted(sf.DECLARED[sf.FRAGMENT])))
    rows = F.when(right, F.transform("lines", row)).otherwise(F.array())
    reason = (
        F.when(F.col("snapshot_time").isNull(), "no_stamp")
        .when((F.size("lines") > 0) & ~right, "columns")
        .when(F.exists("rows", lambda row: ~row["read"]), "values")
        .when(F.exists("rows", lambda row: row["time"] > F.col("snapshot_time")), "future")
    )
    return named.withColumn("rows", rows).select("path", "repo", reason.alias("reason"), "rows")


def fold_files(files: DataFrame, prior: DataFrame, store: str, on_error: str = "quarantine", retire: bool = True) -> DataFrame:
    """Fold the files not yet retired into ``<store>/traffic``; one receipt row per file.

    ``prior`` is the daily table to start from while the store has none.
    With ``on_error="fail"`` any bad file raises :class:`BadFilesError`
    before anything is written.  Otherwise bad files stay pending and are
    listed with their reason in ``<store>/quarantined``.  Files are listed in
    ``<store>/retired`` after the table is published, and only with
    ``retire``.  A stop in between folds them again, which changes nothing,
    as every metric is a maximum.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    spark = files.sparkSession
    retired, listed = sinks.stored(spark, f"{store}/retired"), sinks.stored(spark, f"{store}/quarantined")
    pending = files if retired is None else files.join(retired.select("path"), "path", "left_anti")
    judged = judge_files(pending).checkpoint()
    bad = judged.filter("reason is not null").select("path", "reason")
    if on_error == "fail" and (first := bad.first()):
        raise BadFilesError(f"{bad.count()} bad files, such as {first.path}: {first.reason}")
    current = sinks.read_latest(spark, f"{store}/traffic")
    before = prior if current is None else current
    rows = judged.filter("reason is null").select("path", "repo", F.inline("rows"))
    new = (
        rows.select("path", "repo", "time").distinct().join(before.select("repo", "time"), ["repo", "time"], "left_anti")
        .groupBy("path").agg(F.count("*").alias("new_days"))
    )
    receipts = judged.join(new, "path", "left").select(
        "path", F.when(F.col("reason").isNull(), "retired").otherwise("quarantined").alias("action"), "reason",
        F.when(F.col("reason").isNull(), F.size("rows")).otherwise(0).cast("long").alias("rows"),
        F.coalesce("new_days", F.lit(0)).alias("new_days"),
    ).checkpoint()
    if current is None or not rows.isEmpty():
        sinks.publish(merge_aggregate(before, rows), f"{store}/traffic", replaces=True)
    unlisted = bad if listed is None else bad.join(listed, ["path", "reason"], "left_anti")
    unlisted.write.mode("append").parquet(f"{store}/quarantined")
    if retire:
        receipts.filter("action = 'retired'").select("path").write.mode("append").parquet(f"{store}/retired")
    return receipts


def fold_fragment_files(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fold the landed traffic files into the stored daily table; what became of each file."""
    t = Tables(prepare(spark), root)
    return fold_files(t.snapshot_files, t.prior_traffic, store or run_folder(spark, "fold_fragment_files"))
