"""Near-duplicate texts by a chosen-path join of their word shingles.

Each run sends a set down a path: every step picks the set's token with the
smallest hash under the path so far, so two sets part ways with the share of
tokens they do not have in common.  Sets that meet in a small bucket are
compared exactly; larger buckets are split by the next step of the path.
Enough runs are made for two sets at the threshold to meet with the wanted recall.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapseries.llm.repeats import SPACES, gram_hashes, mix, word_hashes

#: Buckets are small enough after the first of these steps, or split further up to the last.
#: More steps make fewer comparisons in large buckets, but need more runs for the same recall.
FIRST_STEPS, MOST_STEPS = 2, 3
#: Sets compared with each other at once.  Buckets still larger at the end of the path are dealt
#: into parts of about this size, and every two parts are compared.
BUCKET = 200


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle."""
    words = SPACES.findall(text or "")
    return np.unique(gram_hashes(word_hashes(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)


def paths(tokens: np.ndarray, runs: int) -> list[int]:
    """The path of a set after each of its later steps, run by run."""
    path, found = np.arange(1, runs + 1, dtype=np.uint64), []
    for step in range(MOST_STEPS):
        salt = mix(path)[:, None]
        # A long text is hashed piece by piece, so that memory does not grow with the runs.
        least = [mix(tokens[at : at + 4096] ^ salt).min(axis=1) for at in range(0, len(tokens), 4096)]
        path = mix(np.minimum.reduce(least) + path)
        if step + 1 >= FIRST_STEPS:
            found.append(path.astype(np.int64))
    return np.stack(found, axis=1).ravel().tolist()


def set_number(tokens: np.ndarray) -> int | None:
    """A hash of the whole set; null without tokens."""
    return int.from_bytes(blake2b(tokens, digest_size=8).digest(), signed=True) if len(tokens) else None


def set_of(size: int) -> Column:
    """The number of a text's set of shingles; null where it has no words."""

    @F.pandas_udf("long")
    def number(texts: pd.Series) -> pd.Series:
        return pd.Series([set_number(shingles(text, size)) for text in texts], dtype="Int64")

    return number("text")


def with_paths(docs: DataFrame, size: int, runs: int) -> DataFrame:
    """Rows (doc_id, set, paths) for each of ``docs``; without the shingles, so that little is stored."""

    def describe(frames):
        for frame in frames:
            sets = [shingles(text, size) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "set": pd.array([set_number(s) for s in sets], "Int64"),
                "paths": [paths(s, runs) if len(s) else None for s in sets],
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(describe, f"doc_id {kind}, set long, paths array<long>")


def with_tokens(docs: DataFrame, size: int) -> DataFrame:
    """The shingles of each distinct set of ``docs``, as (set, tokens).

    They are cut to 32 bits, half of what there would be to move.  Texts of
    n and m shingles then share n * m / 2**32 more by chance, mostly none.
    """

    def describe(frames):
        for frame in frames:
            sets = [s for s in (shingles(text, size) for text in frame["text"]) if len(s)]
            yield pd.DataFrame({"set": map(set_number, sets), "tokens": [(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]})

    return docs.select("text").mapInPandas(describe, "set long, tokens binary").dropDuplicates(["set"])


def compare(ids: np.ndarray, tokens: list[np.ndarray], side: np.ndarray | None, earlier: np.ndarray, threshold: float):
    """Links of one block that no earlier run has met: sets, the first one each hangs together with, and their counts.

    ``ids`` ascend.  Sets are compared with those on the other ``side``, or
    all with each other without sides.  ``earlier`` has the buckets of the
    runs before; sets that shared one have been compared.
    """
    sizes = np.array([len(t) for t in tokens])
    unmet = ~(earlier[:, None] == earlier[None]).any(axis=2)
    unmet &= np.minimum.outer(sizes, sizes) >= threshold * np.maximum.outer(sizes, sizes)
    unmet &= np.tri(len(ids), k=-1, dtype=bool)
    if side is not None:
        unmet &= side[:, None] != side
    similar = np.zeros_like(unmet)
    if unmet.any():
        known, columns = np.unique(np.concatenate(tokens), return_inverse=True)
        columns = np.split(columns, np.cumsum(sizes)[:-1])
        member = np.zeros(len(known), bool)
        for i in np.flatnonzero(unmet.any(axis=1)):
            others = np.flatnonzero(unmet[i])
            starts = np.cumsum(sizes[others]) - sizes[others]
            member[columns[i]] = True
            shared = np.add.reduceat(member[np.concatenate([columns[j] for j in others])], starts, dtype=np.int64)
            member[columns[i]] = False
            similar[i, others] = shared >= threshold * (sizes[others] + sizes[i] - shared)
    similar |= similar.T
    linked = similar.any(axis=1)
    # Labels spread inside the block until each set knows the first one it hangs together with.
    label = np.arange(len(ids))
    while linked.any():
        lower = np.minimum(label, np.where(similar, label, len(ids)).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    return ids[linked], ids[label[linked]], similar.sum(axis=1)[linked]


def similar_sets(sets: DataFrame, tokens: DataFrame, runs: int, threshold: float) -> DataFrame:
    """Rows (a, b, links) that join all sets met as similar; ``sets`` has set and paths, ``tokens`` set and tokens."""
    steps = MOST_STEPS - FIRST_STEPS + 1
    step = sets.select("set", F.posexplode("paths").alias("at", "path"))
    sizes = step.groupBy("at", "path").agg(F.count("*").alias("n"))
    run = F.floor(F.col("at") / steps).cast("int").alias("run")
    # The shallowest small bucket of a run, else the deepest large one.
    rank = F.when(F.col("n") <= BUCKET, F.col("at")).otherwise(1_000_000 - F.col("at"))
    chosen = (
        step.join(sizes, ["at", "path"])
        .groupBy("set", run)
        .agg(F.min_by(F.struct("path", "n"), rank).alias("bucket"))
        .select("set", "run", F.col("bucket.path").alias("bucket"), "bucket.n")
        .filter("n > 1")
        .checkpoint()
    )
    own = chosen.groupBy("set").agg(F.map_from_entries(F.collect_list(F.struct("run", "bucket"))).alias("by_run"))
    # A set without a bucket in some run gets its own hash there, which no other set has.
    buckets = F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.col("by_run")[r], F.col("set")))
    rows = tokens.join(own, "set").select("set", "tokens", buckets.alias("buckets"))
    # Every part of a bucket meets itself and each other part, in a block of its own.
    parts = F.ceil(F.col("n") / BUCKET)
    pair = lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high"), (F.col("part") > other).alias("side")
    )
    blocks = (
        chosen.withColumn("part", F.pmod(F.xxhash64("set", "run"), parts))
        .withColumn("block", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), pair)))
        .select("set", "run", "bucket", "block.*")
    )
    key = ["run", "bucket", "low", "high"]

    def compare_blocks(frames):
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            keys = frame[key].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            rest = frame.iloc[starts[-1] :]
            yield from compare_all(frame, starts)
        if rest is not None:
            yield from compare_all(rest, np.array([0, len(rest)]))

    def compare_all(frame, starts):
        ids, run, side, inner = (x.to_numpy() for x in (frame["set"], frame["run"], frame["side"], frame["low"] == frame["high"]))
        tokens, met = frame["tokens"].to_numpy(), frame["buckets"].to_numpy()
        found = []
        for start, end in zip(starts, starts[1:]):
            if end - start > 1:
                at = slice(start, end)
                earlier = np.stack(met[at])[:, : run[start]]
                sets = [np.frombuffer(t, np.uint32) for t in tokens[at]]
                found.append(compare(ids[at], sets, None if inner[start] else side[at], earlier, threshold))
        if found:
            yield pd.DataFrame(dict(zip(("a", "b", "links"), map(np.concatenate, zip(*found)))))

    return (
        blocks.join(rows, "set").repartition(*key).sortWithinPartitions(*key, "set")
        .mapInPandas(compare_blocks, "a long, b long, links long")
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) hangs together with, as (id, component).

    Ids take the smallest label among their neighbours and then that label's
    own label, so long chains close in few rounds.
    """
    edges = links.select("a", "b").filter("a != b").distinct()
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).checkpoint()
    while True:
        near = edges.join(labels.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("a").alias("next"), F.col("label").alias("further"))
        moved = lower.join(jump, "next", "left").select(
            "a", F.least("next", "further").alias("label"), (F.least("next", "further") < F.col("label")).alias("moved")
        ).checkpoint()
        labels = moved.select("a", "label")
        if moved.filter("moved").isEmpty():
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component"))


def classify(docs: DataFrame, size: int, threshold: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """The set of each document, as (doc_id, set, ...), and of each set the first document of its class and the number of links."""
    # Two sets in large buckets meet only where they share all steps.
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**MOST_STEPS))
    members = with_paths(docs, size, runs).checkpoint()
    sets = members.filter("set is not null").dropDuplicates(["set"]).select("set", "paths")
    links = similar_sets(sets, with_tokens(docs, size), runs, threshold).checkpoint()
    counts = links.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("n_links"))
    joined = components(links).withColumnRenamed("id", "set")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "set")).alias("first")
    by_set = (
        members.filter("set is not null").groupBy("set").agg(first).join(joined, "set", "left").join(counts, "set", "left")
        .select("set", "first", F.coalesce("component", "set").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")).checkpoint()
    )
    leaders = by_set.groupBy("component").agg(F.min("first").alias("leader"))
    return members, by_set.join(leaders, "component").select(
        F.col("set").alias("__set"), F.col("leader").alias("__leader"), F.col("n_links").alias("__links")
    )


def with_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Add class_id, n_links and first_of_class to ``docs`` by its column __set, which goes."""
    alone = F.col("__set").isNull()
    leads = (F.col("__leader.set") == F.col("__set")) & F.col("__leader.doc_id").eqNullSafe(F.col("doc_id"))
    return docs.join(classes, "__set", "left").withColumns({
        "class_id": F.when(alone, F.col("doc_id")).otherwise(F.col("__leader.doc_id")),
        "n_links": F.coalesce("__links", F.lit(0)), "first_of_class": alone | leads,
    }).drop("__set", "__leader", "__links")


def duplicate_classes(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.998) -> DataFrame:
    """The class of each document as :func:`near_duplicates` tells it, without the other columns of ``docs``."""
    members, classes = classify(docs, size, threshold, recall)
    return with_class(members.select("doc_id", F.col("set").alias("__set")), classes)


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.998) -> DataFrame:
    """Add class_id, n_links and first_of_class to ``docs``; one row per input row.

    Documents belong to one class when links of Jaccard similarity
    ``threshold`` or more between their sets of ``size``-word shingles join
    them.  ``class_id`` is the smallest doc_id of the class and n_links the
    number of different other sets found similar.  Documents with equal sets
    share a class without a link.  A text without words is alone in its
    class.  Rows that agree in doc_id and words count as one document, so all
    of them are first of their class, or none.  Columns of ``docs`` with these
    names are replaced.  Texts are read three times rather than stored.
    """
    docs = docs.drop("class_id", "n_links", "first_of_class")
    _, classes = classify(docs, size, threshold, recall)
    return with_class(docs.withColumn("__set", set_of(size)), classes)
