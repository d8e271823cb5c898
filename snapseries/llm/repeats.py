"""Remove passages that occur more than once anywhere in a corpus.

Documents are dealt into shards of bounded size, where equal texts are looked
at once, and passages are narrowed down in two rounds: first by one
anchor per window (the smallest hash of the short grams in it, which equal
windows share), then, where the surroundings of a recurring anchor differ, by
the windows that hold it.  Each shard compiles its recurring passages into an
Aho-Corasick automaton and streams its texts through it.  Only hashes are
compared across shards, one per shard at most, so a passage that a third of all
texts share weighs no more than others.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapseries.session import run_folder

SHARD_CHARS = 1_000_000
#: Windows hashed at once, few enough for the processor's cache; with the window added they must fit into PLACE.
BLOCK = 12_000
PLACE = np.uint64(0xFFFF)
SPACES = re.compile(r"[^\x20\x09-\x0D]+")


#: What a shard is told: anchors whose regions all recur, anchors whose windows must be looked at, and recurring windows.
SURE, MIXED, WINDOW = 0, 1, 2


@dataclass(frozen=True)
class Units:
    """What a text is made of: how to take it apart, hash its units, find passages and join what is left."""

    window: int
    gram: int
    split: Callable
    hashes: Callable
    locate: Callable
    join: Callable


def word_hashes(words: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=True) if words else np.zeros(0, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def gram_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` units, put together from runs of 1, 2, 4, ... units."""
    n = len(units) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    whole, at, run, size = np.zeros(n, np.uint64), 0, units, 1
    while True:
        if length & size:
            whole = mix(whole * np.uint64(3) + run[at : at + n])
            at += size
        if at == length:
            return whole
        run = mix(run[:-size] * np.uint64(5) + run[size:])
        size *= 2


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    rest = width - size
    return best(values[:-rest], values[rest:]) if rest else values


class Shard:
    """The distinct texts of one shard laid end to end, with hashes of their units and grams.

    The anchor of a window is its first gram of smallest hash.  Neighbouring
    windows with one anchor form a region.  Equal windows have equal anchors
    but always lie in different regions.
    """

    def __init__(self, texts: pd.Series, kind: Units):
        self.text_of, distinct = pd.factorize(texts)
        self.times = np.bincount(self.text_of, minlength=len(distinct))
        self.kind, self.units = kind, [kind.split(text) for text in distinct]
        lengths = np.array([len(units) for units in self.units], np.int64)
        self.ends = np.cumsum(lengths)
        self.hashes = np.concatenate([kind.hashes(units) for units in self.units] or [np.zeros(0, np.uint64)])
        starts = max(len(self.hashes) - kind.window + 1, 0)
        self.whole = np.repeat(self.ends, lengths)[:starts] - np.arange(starts) >= kind.window
        self.grams = np.zeros(max(len(self.hashes) - kind.gram + 1, 0), np.uint64)
        self.anchors = np.zeros(starts, np.int64)
        for at in range(0, starts, BLOCK):
            grams = gram_hashes(self.hashes[at : at + BLOCK + kind.window - 1], kind.gram)
            self.grams[at : at + len(grams)] = grams
            # The place in the low bits tells equal grams apart, so the smallest value is the first of them.
            placed = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
            first = sliding(np.minimum, placed, kind.window - kind.gram + 1) & PLACE
            self.anchors[at : at + len(first)] = first.astype(np.int64) + at
        edges = np.flatnonzero(np.diff(np.where(self.whole, self.anchors, -1), prepend=-1, append=-1))
        inside = self.whole[edges[:-1]]
        self.first, self.last = edges[:-1][inside], edges[1:][inside] - 1
        self.keys = self.grams[self.anchors[self.first]].astype(np.int64)

    def window_hashes(self, places: np.ndarray) -> np.ndarray:
        """Hashes of the windows at ``places``, put together from grams that cover them."""
        whole, last = np.zeros(len(places), np.uint64), self.kind.window - self.kind.gram
        for at in [*range(0, last, self.kind.gram), last]:
            whole = mix(whole * np.uint64(3) + self.grams[places + at])
        return whole.astype(np.int64)

    def windows(self, regions: np.ndarray) -> np.ndarray:
        """Places of all windows in the chosen regions."""
        edges = np.zeros(len(self.whole) + 1, np.int8)
        edges[self.first[regions]] += 1
        edges[self.last[regions] + 1] -= 1
        return np.flatnonzero(np.cumsum(edges[:-1], dtype=np.int8))

    def copies(self, places: np.ndarray) -> np.ndarray:
        """How many documents of the shard have the text at each place."""
        return self.times[np.searchsorted(self.ends, places, side="right")]


def locate(texts: Shard, places: np.ndarray) -> np.ndarray:
    """Which units lie in a recurring passage, given the places of all recurring windows."""
    covered = np.zeros(len(texts.hashes) + 1, bool)
    if not len(places):
        return covered[:-1]
    numbers = np.unique(texts.hashes, return_inverse=True)[1]
    text_of = np.searchsorted(texts.ends, places, side="right")
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(text_of) > 0)) + 1
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    for run in np.split(places, breaks):
        automaton.add_word(tuple(numbers[run[0] : run[-1] + texts.kind.window].tolist()))
    automaton.make_automaton()
    for text in np.unique(text_of):
        start = texts.ends[text - 1] if text else 0
        for last, length in automaton.iter(tuple(numbers[start : texts.ends[text]].tolist())):
            covered[start + last + 1 - length : start + last + 1] = True
    return covered[:-1]


def join_words(words: list[str], gone: np.ndarray) -> bytes:
    return " ".join(compress(words, ~gone)).encode()


WORDS = Units(35, 8, SPACES.findall, word_hashes, locate, join_words)


def remove_repeats(docs: DataFrame, kind: Units, digest: bool = False) -> DataFrame:
    """Add kept, n_units, n_removed and n_spans (removed runs) to ``docs``; one row per input row.

    A unit goes when it lies in a window of ``kind.window`` units that also
    starts anywhere else, in the same text or another, so every copy of a
    passage goes.  ``kept`` holds the remaining units as UTF-8.  A null text
    has no units.  Columns of ``docs`` with these names are replaced.  With
    ``digest``, ``kept`` is the SHA-256 of those units, as lowercase hex in
    UTF-8, so that no text has to be moved back to its row.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeats")
    docs = docs.drop("kept", "n_units", "n_removed", "n_spans")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("__row"), F.lit(chars // SHARD_CHARS + 1)).alias("shard")
    texts = rows.filter("text is not null").select(shard, "__row", "text")

    def count_anchors(frame: pd.DataFrame) -> pd.DataFrame:
        texts = Shard(frame["text"], kind)
        ends = texts.window_hashes(texts.first) * 3 + texts.window_hashes(texts.last)
        found = pd.DataFrame({"key": texts.keys, "n": texts.copies(texts.first), "region": ends})
        found = found.groupby("key").agg(n=("n", "sum"), low=("region", "min"), high=("region", "max"))
        return found.reset_index().assign(shard=frame["shard"].iloc[0])

    def count_windows(frame: pd.DataFrame, mixed: pd.DataFrame) -> pd.DataFrame:
        if frame.empty or mixed.empty:
            return pd.DataFrame({"shard": [], "key": [], "n": []})
        texts = Shard(frame["text"], kind)
        places = texts.windows(np.isin(texts.keys, mixed["key"]))
        found = pd.DataFrame({"key": texts.window_hashes(places), "n": texts.copies(places)})
        return found.groupby("key", as_index=False)["n"].sum().assign(shard=frame["shard"].iloc[0])

    def remove(frame: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        texts = Shard(frame["text"], kind)
        sure, mixed, windows = (found["key"][found["what"] == what].to_numpy() for what in (SURE, MIXED, WINDOW))
        places = texts.windows(np.isin(texts.keys, mixed))
        places = places[np.isin(texts.window_hashes(places), windows)]
        places = np.union1d(places, texts.windows(np.isin(texts.keys, sure)))
        gone = np.split(kind.locate(texts, places), texts.ends[:-1])
        rest = [kind.join(units, out) for units, out in zip(texts.units, gone)]
        rest = [sha256(kept).hexdigest().encode() for kept in rest] if digest else rest
        cut = pd.DataFrame({
            "kept": rest, "n_units": [len(units) for units in texts.units], "n_removed": [int(out.sum()) for out in gone],
            "n_spans": [int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) > 0)) for out in gone],
        })
        return cut.iloc[texts.text_of].assign(__row=frame["__row"].to_numpy())

    by_shard, every = texts.groupBy("shard"), Window.partitionBy("key")
    anchors = (
        by_shard.applyInPandas(count_anchors, "shard long, key long, n long, low long, high long")
        .withColumns({"total": F.sum("n").over(every), "same": F.min("low").over(every) == F.max("high").over(every)})
        .filter("total > 1").select("shard", "key", F.when(F.col("same"), SURE).otherwise(MIXED).alias("what"))
    )
    windows = (
        by_shard.cogroup(anchors.filter(F.col("what") == MIXED).groupBy("shard"))
        .applyInPandas(count_windows, "shard long, key long, n long")
        .withColumn("total", F.sum("n").over(every)).filter("total > 1").select("shard", "key", F.lit(WINDOW).alias("what"))
    )
    cleaned = by_shard.cogroup(anchors.unionByName(windows).groupBy("shard")).applyInPandas(
        remove, "__row long, kept binary, n_units long, n_removed long, n_spans long"
    )
    none = {"kept": F.lit(sha256().hexdigest() if digest else "").cast("binary"), "n_units": F.lit(0), "n_removed": F.lit(0), "n_spans": F.lit(0)}
    return rows.join(cleaned, "__row", "left").withColumns(
        {name: F.coalesce(name, value) for name, value in none.items()}
    ).drop("__row")
