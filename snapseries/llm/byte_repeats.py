"""Remove byte strings that occur more than once anywhere in a corpus, found with suffix arrays.

Every window of a text has an anchor, the smallest hash of the short grams in
it, and equal windows have equal anchors.  Neighbouring windows with one anchor
form a region.  Where all regions of an anchor are the same, they recur as a
whole.  The bytes of the others meet by anchor.  Laid side by side, they are cut
where two of them begin to differ, and a suffix array of the cut pieces tells
how far each agrees with another one.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapseries.llm.repeats import SHARD_CHARS, Shard, Units, mix
from snapseries.llm.suffix_array import longest_matches
from snapseries.session import run_folder

#: Regions whose suffixes are sorted at once.
BATCH = 20_000
#: An anchor with more different regions than this is looked up window by window, by Spark.
CROWD = 1_000

BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64))
BYTES = Units(
    200, 64, str.encode, lambda text: BYTE_HASHES[np.frombuffer(text, np.uint8)], None,
    lambda text, gone: np.frombuffer(text, np.uint8)[~gone].tobytes(),
)


def shared(a: bytes, b: bytes) -> int:
    """How many bytes ``a`` and ``b`` have in common at their start."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def cuts(sides: list[bytes]) -> list[int]:
    """Where any two of ``sides`` begin to differ, and the greatest length."""
    ranked = sorted(sides)
    return sorted({shared(a, b) for a, b in pairwise(ranked)} - {0} | {len(max(sides, key=len))} - {0})


def recurring_starts(regions: pd.DataFrame, window: int) -> pd.DataFrame:
    """Which windows of different regions start in another one too, as ranges low to high in their region.

    ``regions`` has key, region, n (times it occurs), anchor (its place in
    bytes) and bytes.  All regions of a key must be there.
    """
    text, spans, numbers = [], [], {}
    for key, group in regions.groupby("key", sort=False):
        anchors, bodies = group["anchor"].tolist(), group["bytes"].tolist()
        left = cuts([body[:at][::-1] for at, body in zip(anchors, bodies)])
        columns = [-at for at in reversed(left)] + [0] + cuts([body[at:] for at, body in zip(anchors, bodies)])
        for row, at, body in zip(group.index, anchors, bodies):
            for begin, end in pairwise(columns):
                low, high = max(begin + at, 0), min(end + at, len(body))
                if low < high:
                    spans.append((row, begin, min(end, 1), at, high))
                    text.append(numbers.setdefault((key, begin, body[low:high]), len(numbers) + 1))
            spans.append(None)
            text.append(0)
    found = []
    for i, same in enumerate(longest_matches(text)):
        if same:
            row, begin, end, at, _ = spans[i]
            low, high = max(begin + at, 0), min(end + at - 1, spans[i + same - 1][4] - window)
            if begin <= 0 and low <= high:
                found.append((row, low, high))
    found = pd.DataFrame(found, columns=["row", "low", "high"]).astype("int64")
    return regions[["key", "region"]].loc[found["row"]].reset_index(drop=True).join(found[["low", "high"]])


def recurring_ranges(regions: DataFrame, window: int) -> DataFrame:
    """Ranges of recurring windows (key, region, low, high) of the regions that shards have found.

    Regions that occur twice recur as a whole.  Anchors with up to ``CROWD``
    regions are compared by suffix arrays, about ``BATCH`` regions at a time.
    The windows of more crowded anchors are counted one by one, so that no task
    holds all regions of an anchor.
    """
    different = regions.groupBy("key", "region").agg(
        F.sum("n").alias("n"), F.first("anchor").alias("anchor"), F.first("bytes").alias("bytes")
    ).checkpoint()
    last = F.octet_length("bytes") - window
    whole = different.filter("n > 1").select("key", "region", F.lit(0).alias("low"), last.alias("high"))
    crowded = different.groupBy("key").count().filter(F.col("count") > CROWD).select("key")
    batch = F.pmod(F.xxhash64("key"), F.lit(different.count() // BATCH + 1))
    compared = (
        different.join(crowded, "key", "left_anti").groupBy(batch.alias("batch"))
        .applyInPandas(
            lambda frame: recurring_starts(frame, window), "key long, region long, low int, high int"
        )
    )
    windows = different.join(crowded, "key", "left_semi").select(
        "key", "region", "n", "bytes", F.explode(F.sequence(F.lit(0), last)).alias("low")
    ).withColumn("window", F.xxhash64(F.substring("bytes", F.col("low") + 1, F.lit(window)))).drop("bytes")
    often = windows.groupBy("key", "window").agg(F.sum("n").alias("n")).filter("n > 1").select("key", "window")
    single = windows.join(often, ["key", "window"], "left_semi").select("key", "region", "low", F.col("low").alias("high"))
    return whole.unionByName(compared).unionByName(single)


def remove_repeated_bytes(docs: DataFrame, kind: Units = BYTES, digest: bool = False) -> DataFrame:
    """Add kept, n_units (bytes), n_removed and n_spans (removed runs) to ``docs``; one row per input row.

    A byte goes when it lies in a string of ``kind.window`` bytes that also
    starts anywhere else, in the same text or another, so every copy goes.
    ``kept`` holds the remaining bytes or, with ``digest``, their SHA-256 as
    lowercase hex in UTF-8.  A null text has no bytes.  Columns of ``docs``
    with these names are replaced.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "byte-repeats")
    docs.drop("kept", "n_units", "n_removed", "n_spans").withColumn(
        "__row", F.monotonically_increasing_id()
    ).write.option("compression", "zstd").parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("__row"), F.lit(chars // SHARD_CHARS + 1)).alias("shard")
    by_shard = rows.filter("text is not null").select(shard, "__row", "text").groupBy("shard")

    def region_ids(texts: Shard) -> np.ndarray:
        return texts.window_hashes(texts.first) * 3 + texts.window_hashes(texts.last)

    def count_anchors(frame: pd.DataFrame) -> pd.DataFrame:
        texts = Shard(frame["text"], kind)
        found = pd.DataFrame({"key": texts.keys, "n": texts.copies(texts.first), "region": region_ids(texts)})
        found = found.groupby("key").agg(n=("n", "sum"), low=("region", "min"), high=("region", "max"))
        return found.reset_index().assign(shard=frame["shard"].iloc[0])

    def take_regions(frame: pd.DataFrame, mixed: pd.DataFrame) -> pd.DataFrame:
        if frame.empty or mixed.empty:
            return pd.DataFrame({name: [] for name in ("shard", "key", "region", "n", "anchor", "bytes")})
        texts = Shard(frame["text"], kind)
        chosen = np.isin(texts.keys, mixed["key"])
        first, last, body = texts.first[chosen], texts.last[chosen], b"".join(texts.units)
        found = pd.DataFrame({
            "key": texts.keys[chosen], "region": region_ids(texts)[chosen], "n": texts.copies(first),
            "anchor": texts.anchors[first] - first, "first": first, "end": last + kind.window,
        })
        found = found.groupby(["key", "region"], as_index=False).agg(
            {"n": "sum", "anchor": "first", "first": "first", "end": "first"}
        )
        found["bytes"] = [body[low:high] for low, high in zip(found.pop("first"), found.pop("end"))]
        return found.assign(shard=frame["shard"].iloc[0])

    def remove(frame: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        texts = Shard(frame["text"], kind)
        edges = np.zeros(len(texts.hashes) + 1, np.int64)
        whole = found["low"] < 0
        sure = np.isin(texts.keys, found["key"][whole])
        np.add.at(edges, texts.first[sure], 1)
        np.add.at(edges, texts.last[sure] + kind.window, -1)
        ranges = found[~whole]
        places = pd.DataFrame({"key": texts.keys, "region": region_ids(texts), "first": texts.first})
        places = places[np.isin(texts.keys, ranges["key"])].merge(ranges, on=["key", "region"])
        np.add.at(edges, (places["first"] + places["low"]).to_numpy(np.int64), 1)
        np.add.at(edges, (places["first"] + places["high"]).to_numpy(np.int64) + kind.window, -1)
        gone = np.split(np.cumsum(edges)[:-1] > 0, texts.ends[:-1])
        rest = [kind.join(units, out) for units, out in zip(texts.units, gone)]
        cut = pd.DataFrame({
            "kept": [sha256(kept).hexdigest().encode() for kept in rest] if digest else rest,
            "n_units": [len(units) for units in texts.units], "n_removed": [int(out.sum()) for out in gone],
            "n_spans": [int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) > 0)) for out in gone],
        })
        return cut.iloc[texts.text_of].assign(__row=frame["__row"].to_numpy())

    every = Window.partitionBy("key")
    anchors = (
        by_shard.applyInPandas(count_anchors, "shard long, key long, n long, low long, high long")
        .withColumns({"total": F.sum("n").over(every), "same": F.min("low").over(every) == F.max("high").over(every)})
        .filter("total > 1").select("shard", "key", "same")
    )
    by_shard.cogroup(anchors.filter("not same").groupBy("shard")).applyInPandas(
        take_regions, "shard long, key long, region long, n long, anchor int, bytes binary"
    ).write.option("compression", "zstd").parquet(f"{folder}/regions")
    regions = spark.read.parquet(f"{folder}/regions")
    ranges = regions.select("shard", "key", "region").join(recurring_ranges(regions, kind.window), ["key", "region"])
    # An anchor whose regions are all the same is told by a negative range.
    sure = anchors.filter("same").selectExpr("shard", "key", "0L region", "-1 low", "-1 high")
    cleaned = by_shard.cogroup(sure.unionByName(ranges).groupBy("shard")).applyInPandas(
        remove, "__row long, kept binary, n_units long, n_removed long, n_spans long"
    )
    none = {"kept": F.lit(sha256().hexdigest() if digest else "").cast("binary"), "n_units": F.lit(0), "n_removed": F.lit(0), "n_spans": F.lit(0)}
    return rows.join(cleaned, "__row", "left").withColumns(
        {name: F.coalesce(name, value) for name, value in none.items()}
    ).drop("__row")
