"""Near-duplicate texts by 64-bit fingerprints that differ in few bits.

The bits are put into groups of correlated ones.  If two fingerprints differ in
at most ``bits`` places, then for thresholds that add up to ``bits + 1 - groups``
they differ within the threshold in one of the groups at least.  Thresholds are
chosen to leave the fewest candidates, as estimated from how often bits occur
together in all fingerprints.  A threshold above zero is probed by leaving
that many bits of the group out of the key.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapseries.llm.similar_sets import components

#: What it costs to move one key, in comparisons of two fingerprints.
KEY_COST = 200
#: Fingerprints of one key that are compared at once; more are dealt into parts, and every two parts compared.
PART = 4000


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, repeats included; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    runs = zip(*(words[at:] for at in range(min(size, len(words)))))
    return np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, runs)), np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The bits set in over half the hashes, as a signed number."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column = "text", size: int = 3) -> Column:
    """SimHash of a text's runs of ``size`` words, A to Z in lower case; zero for a null text or one without words."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([majority(shingle_hashes(text, size)) for text in texts], dtype="int64")

    return simhash(text)


def bits_together(prints: DataFrame) -> np.ndarray:
    """In how many rows of ``prints`` each two of the 64 bits are set; a 65th counts as always set."""

    def count(frames):
        both = np.zeros((65, 65))
        for frame in frames:
            bits = np.unpackbits(frame["fingerprint"].to_numpy(np.int64).view(np.uint8), bitorder="little").reshape(-1, 64)
            bits = np.hstack([bits, np.ones((len(bits), 1))]).astype(np.float64)
            both += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(65 * 65), "n": both.ravel().astype(np.int64)})

    cells = prints.select("fingerprint").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros(65 * 65)
    for cell, n in cells:
        both[cell] = n
    return both.reshape(65, 65)


def correlated_order(share: np.ndarray) -> list[int]:
    """All bits in a row, each followed by the one most correlated with it of those left."""
    p = np.diag(share)[:64]
    spread = np.sqrt(p * (1 - p))
    tie = np.abs(share[:64, :64] - np.outer(p, p)) / np.maximum(np.outer(spread, spread), 1e-12)
    np.fill_diagonal(tie, -1)
    order, left = [int(tie.max(axis=1).argmax())], set(range(64))
    while left := left - {order[-1]}:
        order.append(max(sorted(left), key=lambda bit: tie[order[-1], bit]))
    return order


def differing(share: np.ndarray, group: list[int], most: int) -> np.ndarray:
    """Chance that two fingerprints differ in 0 to ``most`` bits of a group, each bit depending on the one before."""
    p = np.diag(share)
    odds = np.clip(2 * p * (1 - p), 1e-9, 1 - 1e-9)
    # Chance by the number of bits that differ so far, and by whether the last one does.
    state = np.zeros((most + 1, 2))
    state[0, 0] = 1 - odds[group[0]]
    if most:
        state[1, 1] = odds[group[0]]
    for a, b in zip(group, group[1:]):
        one, other = share[a, b], 1 - p[a] - p[b] + share[a, b]
        both = np.clip(2 * (one * other + (p[a] - one) * (p[b] - one)), 0, min(odds[a], odds[b]))
        after = np.array([(odds[b] - both) / (1 - odds[a]), both / odds[a]])
        differ = state @ np.clip(after, 0, 1)
        state = np.stack([state @ np.clip(1 - after, 0, 1), np.concatenate([[0], differ[:-1]])], axis=1)
    return state.sum(axis=1)


def choose_masks(both: np.ndarray, most: int) -> list[int]:
    """Bit masks so that any two fingerprints differing in ``most`` bits or fewer agree under one of them."""
    n = max(both[64, 64], 1)
    share, best = both / n, (np.inf, [])
    order = correlated_order(share)
    for groups in range(1, most + 2):
        # By the sum of (threshold + 1) over the groups so far: the least cost, and the chosen (group, threshold).
        plans = {0: (0.0, [])}
        for group in np.array_split(order, groups):
            group, longer = group.tolist(), dict(plans)
            odds = differing(share, group, most)
            for total, (cost, chosen) in plans.items():
                for threshold in range(most + 1 - total):
                    keys = comb(len(group), threshold)
                    meets = sum(odds[k] * comb(len(group) - k, threshold - k) for k in range(threshold + 1))
                    plan = cost + n * keys * KEY_COST + n * n / 2 * meets, [*chosen, (group, threshold)]
                    longer[total + threshold + 1] = min(longer.get(total + threshold + 1, (np.inf, [])), plan)
            plans = longer
        best = min(best, plans.get(most + 1, (np.inf, [])))
    return [
        sum(1 << bit for bit in group if bit not in out)
        for group, threshold in best[1] for out in combinations(group, threshold)
    ]


def linked(prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints that hang together with an earlier one through ``most`` differing bits at each step, and that one."""
    left, members, firsts = prints.view(np.uint64), [], []
    while len(left) > 1:
        first, reached, left = left[0], [left[:1]], left[1:]
        while reached and len(left):
            for one in reached.pop():
                near = np.bitwise_count(left ^ one) <= most
                if near.any():
                    reached.append(left[near])
                    members.append(left[near])
                    firsts.append(np.full(len(members[-1]), first))
                    left = left[~near]
    return tuple(np.concatenate(found).view(np.int64) if found else prints[:0] for found in (members, firsts))


def link_fingerprints(prints: DataFrame, most: int) -> DataFrame:
    """Rows (a, b) that join all fingerprints within ``most`` differing bits, without a row for every two of a group."""
    masks = choose_masks(bits_together(prints), most)
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = prints.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("mask")).withColumn(
        "key", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    large = keys.groupBy("mask", "key").agg(F.ceil(F.count("*") / PART).alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("fingerprint"), "parts")
    other = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != part)
    pairs = F.transform(other, lambda other: F.struct(F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high")))
    block = ["mask", "key", "low", "high"]
    blocks = keys.join(large, ["mask", "key"], "left").select(
        "fingerprint", "mask", "key", F.inline(F.when(F.col("parts").isNull(), whole).otherwise(pairs))
    )

    def compare(frames):
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            places = frame[block].to_numpy()
            starts = np.flatnonzero(np.r_[True, (places[1:] != places[:-1]).any(axis=1)])
            rest = frame.iloc[starts[-1] :]
            yield compare_all(frame, starts)
        if rest is not None:
            yield compare_all(rest, np.array([0, len(rest)]))

    def compare_all(frame, starts):
        prints = frame["fingerprint"].to_numpy()
        several = np.flatnonzero(np.diff(starts) > 1)
        found = [linked(prints[starts[at] : starts[at + 1]], most) for at in several]
        a, b = map(np.concatenate, zip((prints[:0], prints[:0]), *found)) if found else (prints[:0], prints[:0])
        return pd.DataFrame({"a": a, "b": b})

    return blocks.repartition(*block).sortWithinPartitions(*block).mapInPandas(compare, "a long, b long")


def group_by_fingerprint(docs: DataFrame, most: int = 3) -> DataFrame:
    """Add component_id to ``docs`` (doc_id, fingerprint, ...): the smallest doc_id of the group; one row per input row.

    Documents belong to one group when steps of at most ``most`` differing
    bits join their fingerprints.  A null doc_id is never the smallest; a
    group of nothing else has none.  A column component_id is replaced, and
    ``docs`` is read several times, so store it if fingerprints are dear.
    """
    docs = docs.drop("component_id")
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    joined = components(link_fingerprints(prints, most)).withColumnRenamed("id", "fingerprint")
    grouped = prints.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return docs.join(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint")
