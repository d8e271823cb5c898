"""Deduplicated WARC archives: equal payloads are stored once, later copies as revisit records.

Archives are gzipped text files of UTF-8 records.  Every record names the run's
``warcinfo`` id in its first field.  That id is drawn at random for each run,
so no payload can hold it, and readers split a file at it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 of ``payload``; five hex digits make four base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(
        F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def resolve_revisits(records: DataFrame, smallest: int = 0) -> DataFrame:
    """Add record_type and refers_to to rows with page_id, payload_digest and payload_bytes.

    Only page ids and digests are grouped.  Of equal payloads of at least
    ``smallest`` bytes, the rows with the smallest page_id are responses and
    the rest revisit it; shorter payloads are all responses.  Rows without a
    page_id revisit the smallest known id, or are responses where none is known.
    """
    originals = (
        records.filter(F.col("payload_bytes") >= smallest)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("__first"))
    )
    first = F.when(F.col("payload_bytes") >= smallest, F.col("__first"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(first), first)
    return (
        records.join(originals, "payload_digest", "left")
        .withColumn("refers_to", refers_to)
        .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))
        .drop("__first")
    )


def first_field(info: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{info}>\r\n"


def write_archives(pages: DataFrame, folder: str, smallest: int = 0) -> str:
    """Write one record per row of ``pages`` (page_id, url, html) below ``folder``; returns the run's id.

    A null html is an empty payload; a null url is left out, and control
    characters in a url are dropped so that they cannot end a header.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        "page_id",
        F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"),
        payload.alias("payload"),
        base32_sha1(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    info = str(uuid.uuid4())
    is_response = F.col("record_type") == "response"
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    page = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(first_field(info)),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", page("page_id")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        field("WARC-Refers-To", page("refers_to")),
        field("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Length", F.when(is_response, F.col("payload_bytes")).otherwise(0).cast("string")),
        F.lit("\r\n"),
        F.when(is_response, F.col("payload")).otherwise(""),
    )
    resolve_revisits(rows, smallest).select(record).write.option("lineSep", END).option("compression", "gzip").text(folder)
    return info


def read_archives(spark: SparkSession, folder: str, info: str) -> DataFrame:
    """One row per record of a run's archives: its header fields and its payload (null for revisits)."""
    lines = spark.read.option("lineSep", first_field(info)).text(folder).filter("value != ''")
    head = F.substring_index("value", END, 1)
    body = F.expr(f"substring(value, length(head) + 5, length(value) - length(head) - 8)")
    field = lambda name, pattern="([^\r]*)": F.nullif(
        F.regexp_extract("head", rf"(?:^|\n){name}: {pattern}", 1), F.lit("")
    )
    return lines.withColumn("head", head).select(
        field("WARC-Record-ID", "<urn:page:([^>]*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]*)").alias("payload_digest"),
        field("WARC-Payload-Length").cast("long").alias("payload_bytes"),
        field("WARC-Refers-To", "<urn:page:([^>]*)>").cast("long").alias("refers_to"),
        F.when(field("WARC-Type") == "response", body).alias("payload"),
    )
