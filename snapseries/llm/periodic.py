"""Find and collapse stretches of text that say one phrase over and over.

Word numbers of many texts are laid end to end and searched at dyadic scales.
At scale ``size``, each block of ``size`` words is compared with all places
``size`` to ``2 * size - 1`` words further on by one convolution: the squared
differences of the word codes sum to zero exactly where the block comes again.
A repeated phrase of that length shows as neighbouring blocks that come again
at the same distance; there the stretch is grown word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, compress
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A stretch is a run if it holds the phrase so many times, and so many words.
TIMES, LEAST_WORDS = 4, 6
#: Words searched at once, unless a single text has more.
PIECE_WORDS = 200_000
#: Numbers transformed at once, few enough for the processor's cache.
BATCH = 1 << 16
#: 3 * 2**30 + 1, a prime with roots of unity of order 2**30; products of two residues fit into 64 bits.
PRIME, GENERATOR = 3_221_225_473, 5


def residue(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


@cache
def roots(size: int, inverse: bool) -> np.ndarray:
    """Powers 0 to size / 2 - 1 of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, residue(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    while size > 1:
        rows = rows.reshape(-1, 2, size // 2)
        low, high = rows[:, 0], rows[:, 1]
        rows = np.stack([residue(low + high), residue(residue(low + np.uint64(PRIME) - high) * roots(size, False))], axis=1)
        size //= 2
    return rows.reshape(count, -1)


def restore(rows: np.ndarray) -> np.ndarray:
    """Undo ``transform``, but for a factor of the row length."""
    count, length = rows.shape
    size = 2
    while size <= length:
        rows = rows.reshape(-1, 2, size // 2)
        low, high = rows[:, 0], residue(rows[:, 1] * roots(size, True))
        rows = np.stack([residue(low + high), residue(low + np.uint64(PRIME) - high)], axis=1)
        size *= 2
    return rows.reshape(count, -1)


def recurrences(codes: np.ndarray, blocks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (block, distance) where the codes of a block come again ``size`` to ``2 * size - 1`` places on.

    ``codes`` goes on for ``2 * size`` places after the last block and is so
    small that no sum of squared differences reaches the prime.
    """
    found = []
    square = np.concatenate([[0], np.cumsum(codes * codes)])
    for at in range(0, len(blocks), max(BATCH // (2 * size), 1)):
        some = blocks[at : at + max(BATCH // (2 * size), 1)]
        start = some[:, None] * size
        block = np.zeros((len(some), 2 * size), np.uint64)
        block[:, :size] = codes[start + np.arange(size)][:, ::-1]
        after = codes[start + size + np.arange(2 * size)].astype(np.uint64)
        product = restore(residue(transform(block) * transform(after)))[:, size - 1 : 2 * size - 1]
        places = start + size + np.arange(size)
        squares = square[start + size] - square[start] + square[places + size] - square[places]
        # sum (x - y)^2 = sum x^2 + sum y^2 - 2 sum xy; the product still has the factor 2 * size.
        same = residue(squares.astype(np.uint64)) * np.uint64(size) % np.uint64(PRIME) == product
        row, distance = np.nonzero(same)
        found.append((some[row], distance + size))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``words``, by start and period.

    ``words`` are numbers from 0; texts are parted by numbers used once, and
    the longest has ``longest`` words.  A run is a stretch of smallest
    period p, of ``TIMES * p`` and ``LEAST_WORDS`` words at least, that no
    neighbouring word extends.
    """
    n, runs = len(words), [np.zeros((0, 3), np.int64)]
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n, np.int64)
    again = words[order[1:]] == words[order[:-1]]
    gap[order[:-1][again]] = np.diff(order)[again]
    # End and period of the run that reaches furthest from each place.
    reach, period = np.zeros(n, np.int64), np.ones(n, np.int64)
    size = 1
    while TIMES * size <= longest:
        # A block comes again only if each of its words does, soon enough.
        blocks = np.flatnonzero(gap < 2 * size)
        # Inside a run of shorter period, distances are multiples of that period and no news.
        blocks = blocks[reach[blocks * size] < np.minimum((blocks + 3) * size - 1, n)]
        if len(blocks):
            found = []
            codes = np.concatenate([words % isqrt(PRIME // size), np.zeros(3 * size, np.int64)])
            block, distance = recurrences(codes, blocks, size)
            end = block * size + size + distance
            new = (end <= n) & ((reach[block * size] < end) | (distance % period[block * size] > 0))
            block, distance = block[new], distance[new]
            order = np.lexsort((block, distance))
            block, distance = block[order], distance[order]
            edge = np.flatnonzero((np.diff(block, prepend=-2, append=-2) != 1) | (np.diff(distance, prepend=-2, append=-2) != 0))
            for first, last in zip(edge, edge[1:] - 1):
                # A run has two whole blocks at least that come again, and ends within a block of them.
                if last > first:
                    far = int(distance[first])
                    low, high = max((block[first] - 1) * size, 0), min((block[last] + 2) * size, n - far)
                    same = words[low:high] == words[low + far : high + far]
                    turns = np.flatnonzero(np.diff(same, prepend=False, append=False)) + low
                    for start, stop in turns.reshape(-1, 2).tolist():
                        if stop - start + far >= max(TIMES * far, LEAST_WORDS):
                            found.append((start, stop - start + far, far))
            for start, length, far in found:
                inside = slice(start, start + length)
                period[inside] = np.where(reach[inside] < start + length, far, period[inside])
                reach[inside] = np.maximum(reach[inside], start + length)
            runs.append(np.array(found, np.int64).reshape(-1, 3))
        gap = np.maximum(gap[: len(gap) // 2 * 2 : 2], gap[1::2])
        size *= 2
    runs = np.concatenate(runs)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(texts: list[list[bytes]]) -> list[tuple]:
    """Starts, lengths and periods of the runs of each text, and its words with each phrase said once."""
    lengths = np.array([len(text) for text in texts])
    if not lengths.any():
        return [([], [], [], b"")] * len(texts)
    ends = np.cumsum(lengths + 1)
    numbers, vocabulary = pd.factorize(np.array(list(chain.from_iterable(texts)), dtype=object))
    words = np.empty(ends[-1], np.int64)
    words[ends - 1] = len(vocabulary) + np.arange(len(texts))
    inside = np.ones(len(words), bool)
    inside[ends - 1] = False
    words[inside] = numbers
    runs = find_runs(words, int(lengths.max()))
    told = np.zeros(len(words) + 1, np.int64)
    np.add.at(told, runs[:, 0] + runs[:, 2], 1)
    np.add.at(told, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(told[:-1]) == 0
    cuts = np.searchsorted(runs[:, 0], ends)
    found = []
    for text, first, end, low, high in zip(texts, ends - lengths - 1, ends, [0, *cuts], cuts):
        own = runs[low:high] - [first, 0, 0]
        rest = compress(text, keep[first : end - 1]) if high > low else text
        found.append((*own.T.tolist(), b" ".join(rest)))
    return found


PLACES = T.ArrayType(T.LongType())


@F.pandas_udf(T.StructType().add("starts", PLACES).add("lengths", PLACES).add("periods", PLACES).add("text", "string"))
def collapsed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Texts split at ASCII white space."""
    for series in texts:
        found, piece, size = [], [], 0
        for text in series:
            piece.append((text or "").encode().split())
            size += len(piece[-1])
            if size >= PIECE_WORDS:
                found += collapse(piece)
                piece, size = [], 0
        found = pd.DataFrame(found + collapse(piece), columns=["starts", "lengths", "periods", "text"])
        yield found.assign(text=found["text"].map(bytes.decode))


def collapse_repetitions(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """Add runs and collapsed to ``docs``; one row per input row.

    ``runs`` lists each stretch that repeats a phrase at least four times as
    (start, length, period) in words, by start and period.  ``collapsed``
    has the words joined by one space, less those after the first ``period``
    of each run.  A null or empty text has no runs and collapses to an empty
    one.  Columns of ``docs`` with these names are replaced.
    """
    found = docs.withColumn("collapsed", collapsed(text))
    runs = F.arrays_zip(
        F.col("collapsed.starts").alias("start"), F.col("collapsed.lengths").alias("length"), F.col("collapsed.periods").alias("period")
    )
    return found.withColumns({"runs": runs, "collapsed": F.col("collapsed.text")})
