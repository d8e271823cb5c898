"""Find benchmark passages in training text with one FM-index per shard of documents.

A shard is the batch of documents a task holds.  Its index covers only the
stretches made up of benchmark words alone, since no passage can lie anywhere
else.  Passages are looked up backwards through the ranks of a wavelet matrix,
and their places found by walking back to the next sampled suffix position.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Over UTF-8 bytes with A-Z lower-cased: ASCII digits and letters, and every character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SAMPLED_EVERY = 16
#: Characters of benchmark text looked up in one pass over the documents.
BLOCK_CHARS = 8_000_000


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().lower())


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared prefix."""
    n, width = len(symbols), 1
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class FmIndex:
    """Backward search over a sequence of symbols whose last one is 0 and occurs nowhere else."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.sampled = np.where(order % SAMPLED_EVERY == 0, order, -1)
        self.levels = []
        row = self.last
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (row >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(row) - int(ones.sum())))
            row = np.concatenate([row[ones == 0], row[ones == 1]])

    def before(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The row that ``symbol`` put before the suffix at row ``end`` leads to."""
        start = np.zeros_like(end)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit) & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return self.first[symbol] + end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For equally long phrases, one per row: the phrase and position of each occurrence."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for symbol in phrases.T[::-1]:
            low, high = self.before(symbol[which], low), self.before(symbol[which], high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, open_ = np.zeros(len(rows), np.int64), np.arange(len(rows))
        steps = 0
        while len(open_):
            known = self.sampled[rows] >= 0
            places[open_[known]] = self.sampled[rows[known]] + steps
            open_, rows = open_[~known], rows[~known]
            rows = self.before(self.last[rows], rows)
            steps += 1
        return places


class Phrases:
    """Windows of ``window`` words of the benchmark items; an item with fewer words is one window."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.ids: dict[bytes, int] = {}
        owners = defaultdict(set)
        for item, text in items:
            # 0 ends the index and 1 parts its stretches.
            words = tuple(self.ids.setdefault(word, len(self.ids) + 2) for word in words_of(text))
            for at in range(max(len(words) - window, 0) + 1 if words else 0):
                owners[words[at : at + window]].add(item)
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.by_length = {n: (np.array(group), [owners[p] for p in group]) for n, group in by_length.items()}
        self.shortest = min(by_length, default=0)

    def find(self, texts: list[str | None]) -> tuple[list[int], list[np.ndarray], list[set]]:
        """Per text: its number of words, which of them lie in a phrase, and the items found."""
        lengths, symbols, places = [], [], []
        offset = 0
        for text in texts:
            words = words_of(text)
            lengths.append(len(words))
            ids = np.fromiter((self.ids.get(word, 0) for word in words), np.int64, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
            for start, end in edges.reshape(-1, 2):
                if end - start >= self.shortest:
                    symbols += [ids[start:end], [1]]
                    places.append(np.arange(offset + start, offset + end + 1))
            offset += len(words)
        hit, items = np.zeros(offset + 1, np.int64), [set() for _ in texts]
        ends = np.cumsum(lengths)
        if symbols:
            index = FmIndex(np.concatenate([*symbols, [0]]).astype(np.int64))
            place = np.concatenate(places)
            for length, (phrases, owners) in self.by_length.items():
                # Words with higher numbers than any in the index cannot be looked up there.
                possible = np.flatnonzero((phrases < len(index.first) - 1).all(axis=1))
                which, at = index.search(phrases[possible])
                which, at = possible[which], place[at]
                np.add.at(hit, at, 1)
                np.add.at(hit, at + length, -1)
                docs = np.searchsorted(ends, at, side="right")
                for doc, phrase in np.unique(np.stack([docs, which], 1), axis=0).tolist():
                    items[doc] |= owners[phrase]
        return lengths, np.split(np.cumsum(hit)[:-1] > 0, ends[:-1]), items


def spans_of(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).reshape(-1, 2).tolist()
    return [{"start": start, "end": end} for start, end in edges]


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Add what of each text occurs in ``benchmark`` (item_id, text); one row per input row.

    Adds n_words, spans (merged runs of hit words, as start and end), items
    (sorted ids of the items found), n_hit and contaminated (at least a
    twentieth of the words hit).  Columns of ``docs`` with these names are
    replaced, all others kept.  A null text has no words; an item without an
    id counts under the empty id.  The benchmark is a stated query set: it is
    sent to the tasks in blocks of bounded size, with one narrow pass each.
    """
    added = ["n_words", "spans", "items", "n_hit", "contaminated"]
    found = docs.drop(*added).withColumns({
        "n_words": F.lit(0).cast("long"),
        "spans": F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        "items": F.expr("cast(array() as array<string>)"),
    })
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    text_of_item = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text")
    for block in range(blocks):
        rows = text_of_item.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = found.mapInArrow(_marker([tuple(row) for row in rows], window), found.schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def _marker(items: list[tuple[str, str]], window: int):
    def mark(batches):
        phrases = Phrases(items, window)
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths, hits, found = phrases.find(batch["text"].to_pylist())
            for hit, spans in zip(hits, batch["spans"].to_pylist()):
                for span in spans:
                    hit[span["start"] : span["end"]] = True
            earlier = batch["items"].to_pylist()
            new = {
                "n_words": lengths,
                "spans": [spans_of(hit) for hit in hits],
                "items": [sorted(ids.union(old)) for ids, old in zip(found, earlier)],
            }
            columns = [pa.array(new[f.name], f.type) if f.name in new else batch[f.name] for f in batch.schema]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return mark
