"""Assign rows to shards by jump consistent hashing and number them inside each shard.

A row's shard follows from its key and the number of shards alone; there is
no ring or table to keep.  Appending a shard moves only the rows that the new
shard takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of ``key``, by jumps drawn from the key's own random stream.

    A key at shard ``b`` jumps next to ``floor((b + 1) / r)`` for its next
    random ``r`` in (0, 1]; the last landing place below ``shards`` counts.
    Every jump goes up by one or more, so ``shards`` draws always suffice.
    Null keys count as one key.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, draw: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, draw), 33) + 1) / F.lit(float(1 << 31))
        landing = F.floor((state["next"] + 1) / r).cast("long")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), landing.alias("next"))
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    draws = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(draws, start, jump, lambda s: s["shard"].cast("int"))


def number_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in column ``slot``.

    Rows are numbered within each input split and shard, then moved up by the
    rows that earlier splits hold, so no task ever sees a whole shard.  The
    split of a row must not change between reads: checkpoint ``rows`` first
    where its source may be read differently.  An existing column ``slot`` is
    replaced; repeated rows get slots of their own.
    """
    split, place, before = "__split", "__place", "__before"
    placed = rows.withColumn(split, F.spark_partition_id()).withColumn(place, F.monotonically_increasing_id())
    counts = placed.groupBy(shard, split).agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy(shard).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard, split, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(before))
    own = Window.partitionBy(shard, split).orderBy(place)
    return (
        placed.withColumn(slot, F.row_number().over(own))
        .join(offsets, [shard, split])
        .withColumn(slot, (F.col(slot) - 1 + F.col(before)).cast("long"))
        .drop(split, place, before)
    )


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Key-stable shards of documents: one row per input row.

    Returns doc_id, size (UTF-8 bytes of the text plus one), text_crc32, law
    (always ``key``), shard, slot and grown_shard, the shard the row would
    have with one more.  A null text counts as empty; documents without an id
    share one shard.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return number_slots(rows.checkpoint()).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
