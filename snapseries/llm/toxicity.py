"""Score texts for toxicity after undoing disguised spellings.

Disguised words (``1d10t``, ``i d i o t``, ``idiooot``) are read as a noisy
channel: every character may stand for itself or a look-alike letter, runs
may be shorter than written, and a gap may end a word or not.  A Viterbi
search picks the reading that fits the corpus best, by its common words and,
for all others, by a model of its letters.  Restored words then count like plain ones in a word model learnt
from labelled texts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: A written word with the look-alikes anywhere in it and marks between its characters.
TOKEN = re.compile(r"(?:[^\W_]|[@$!|+])(?:[*.\-_]*(?:[^\W_]|[@$!|+]))*")
SPACED = re.compile(r"(?<!\w)[\w@$!|+](?:[ .\-_*][\w@$!|+]){2,}(?!\w)")
#: What a disguise must show: a look-alike next to a letter, a letter three times in a row, or marks inside.
DISGUISED = re.compile(r"[^\W\d_][\d@$!|+*.\-_]|[\d@$!|+][^\W\d_]|([^\W\d_])\1\1")
#: A letter three times in a row.
STRETCHED = re.compile(r"([^\W\d_])\1\1")
#: Equal characters, also with gaps between them, or a gap.
RUN = re.compile(r"([^ .\-_*])(?:[ .\-_*]*\1)*|[ .\-_*]+")
#: Log probability that a look-alike symbol between letters, or an odd one at the end, is punctuation.
SELDOM = math.log(0.001)
#: Share of all words from which a word counts as common, so that there are a million at most.
COMMON = 1e-6
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def model_letter(char: str) -> int:
    """0 for a word's edge, 1 to 26 for a to z, 27 for any other letter."""
    return LETTERS.find(char) + 1 or 27


def plain_words(texts) -> Counter:
    """How often each plain word stands in ``texts``."""
    words = Counter()
    for text in texts:
        words.update(re.findall(r"[^\W\d_]+", (text or "").lower()))
    return words


def triple_counts(words) -> np.ndarray:
    """Counts of letter triples in ``words`` (pairs of word and count), edges included."""
    counts = np.zeros((28, 28, 28), np.int64)
    for word, n in words:
        a = b = 0
        for c in [*map(model_letter, word), 0]:
            counts[a, b, c] += n
            a, b = b, c
    return counts


def letter_counts(texts) -> np.ndarray:
    """Counts of letter triples in the plain words of ``texts``, edges included."""
    return triple_counts(plain_words(texts).items())


def spelling_model(docs: DataFrame) -> tuple[np.ndarray, dict[str, float]]:
    """Log probabilities of each letter after the two before it, and of the common words, over all of ``docs``."""

    def count_words(frames):
        for frame in frames:
            words = plain_words(frame["text"])
            if words:
                yield pd.DataFrame({"word": pd.Series(list(words), dtype=object), "n": list(words.values())})

    def count_triples(frames):
        total = np.zeros((28, 28, 28), np.int64)
        for frame in frames:
            total += triple_counts(zip(frame["word"], frame["n"]))
        triple = np.flatnonzero(total)
        yield pd.DataFrame({"triple": triple, "n": total.ravel()[triple]})

    words = docs.select("text").mapInPandas(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total = words.agg(F.sum("n")).first()[0] or 1
    common = {word: math.log(n / total) for word, n in words.filter((F.col("n") > 1) & (F.col("n") >= COMMON * total)).collect()}
    counts = np.full(28**3, 0.1)
    for triple, n in words.mapInPandas(count_triples, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] += n
    counts = counts.reshape(28, 28, 28)
    return np.log(counts / counts.sum(axis=2, keepdims=True)), common


def readings(run: re.Match) -> list[tuple[str, float]]:
    """What a run may stand for, with log probabilities; a space ends a word."""
    char = run[1]
    if char is None:
        return [("", 0.0), (" ", 0.0)]
    length = run[0].count(char)
    gaps = length < len(run[0])
    found = []
    for c in LOOK_ALIKES.get(char, char):
        found.append((c, 0.0))
        if length > 1:
            found.append((c + c, 0.0))
        if gaps:
            found.append((f"{c} {c}", 0.0))
        if gaps and length > 2:
            found += [(f"{c}{c} {c}", 0.0), (f"{c} {c}{c}", 0.0)]
    if char in "@$!|+":
        found.append((" ", 0.0 if char == "!" and run.end() == len(run.string) else SELDOM))
    return found


def speller(letters: np.ndarray, common: dict[str, float]):
    """A function from a disguise to the likeliest plain words behind it."""
    ordered = sorted(common)
    rare = math.log(max(1 - sum(map(math.exp, common.values())), COMMON))

    def follow(state, score: float, char: str):
        """States after one more character: the start of a common word so far, or the last two letters of another one."""
        if char == " ":
            if not state:
                yield "", score
            elif isinstance(state, tuple):
                yield "", score + letters[*state, 0]
            elif state in common:
                yield "", score + common[state]
            return
        code = model_letter(char)
        if isinstance(state, tuple):
            yield (state[1], code), score + letters[*state, code]
            return
        longer = state + char
        at = bisect_left(ordered, longer)
        if at < len(ordered) and ordered[at].startswith(longer):
            yield longer, score
        if not state:
            yield (0, code), score + rare + letters[0, 0, code]

    def restore(written: str) -> list[str]:
        best = {"": (0.0, None)}
        for choices in [*map(readings, RUN.finditer(written.lower())), [(" ", 0.0)]]:
            reached = {}
            for text, chance in choices:
                for start, (score, before) in best.items():
                    ends = [(start, score + chance)]
                    for char in text:
                        ends = [end for state, so_far in ends for end in follow(state, so_far, char)]
                    for state, total in ends:
                        if total > reached.get(state, (-math.inf,))[0]:
                            reached[state] = total, (before, text)
            best = reached
        last, texts = best[""][1], []
        while last:
            last, text = last
            texts.append(text)
        return "".join(reversed(texts)).split()

    return restore


def word_reader(letters: np.ndarray, common: dict[str, float] | None = None):
    """A function from a text to its distinct words, plain and restored."""
    restored = lru_cache(100_000)(speller(letters, common or {}))

    def read(text: str | None) -> set[str]:
        text = (text or "").lower()
        words, odd = set(), set()
        for part in set(text.split()):
            # Nearly all parts are plain words, which need no further look.
            part = part.strip(".,;:?()")
            (words if part.isalpha() else odd).add(part)
        if STRETCHED.search(text):
            odd.update(filter(STRETCHED.search, words))
        words.update(*(re.findall(r"[^\W\d_]+", part) for part in odd))
        tokens = chain(SPACED.findall(text), *map(TOKEN.findall, odd))
        for token in set(tokens):
            if " " in token or DISGUISED.search(token):
                words.update(restored(token))
        return words

    return read


def fit_words(labelled: DataFrame, model: tuple[np.ndarray, dict[str, float]], certainty: float = 5.0) -> dict[str, float]:
    """Weights of words that toxic texts hold clearly more often than others.

    ``labelled`` has text and toxic (0 or 1).  A weight is the log ratio of
    the two shares of texts.  It counts when a likelihood-ratio test finds the
    shares different by ``certainty`` standard deviations, which chance hardly
    reaches for any word.
    """

    def words(frames):
        read = word_reader(*model)
        for frame in frames:
            toxic, clean = Counter(), Counter()
            for text, label in zip(frame["text"], frame["toxic"]):
                (toxic if label else clean).update(read(text))
            both = sorted(toxic.keys() | clean.keys())
            yield pd.DataFrame({"word": both, "bad": [toxic[w] for w in both], "good": [clean[w] for w in both]})

    texts, bad = labelled.agg(F.count("*"), F.sum(F.col("toxic").cast("long"))).first()
    if not bad or bad == texts:
        return {}
    good = texts - bad
    holders = F.col("bad") + F.col("good")

    def surprise(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (
        surprise(F.col("bad"), holders * bad / texts)
        + surprise(F.col("good"), holders * good / texts)
        + surprise(bad - F.col("bad"), (texts - holders) * bad / texts)
        + surprise(good - F.col("good"), (texts - holders) * good / texts)
    )
    weight = F.log((F.col("bad") + 0.5) / (bad + 1.0)) - F.log((F.col("good") + 0.5) / (good + 1.0))
    counts = labelled.select("text", "toxic").mapInPandas(words, "word string, bad long, good long")
    kept = (
        counts.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .select("word", weight.alias("weight"), ratio.alias("ratio"))
        .filter((F.col("weight") > 1) & (F.col("ratio") > certainty**2))
    )
    return {row["word"]: row["weight"] for row in kept.collect()}


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from evidence to the share of toxic texts."""
    x = np.stack([evidence, np.ones_like(evidence)], 1)
    w = np.array([1.0, -2.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - n * p) - 0.01 * w
        w = w + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        w = np.clip(w, [0.0, -20.0], [20.0, 20.0])
    return float(w[0]), float(w[1])


def with_evidence(docs: DataFrame, model: tuple[np.ndarray, dict[str, float]], weights: dict[str, float]) -> DataFrame:
    """Add evidence: the weights of the text's distinct toxic words, damped so that each further one adds less."""

    @F.pandas_udf("double")
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read = word_reader(*model)
        for texts in batches:
            yield texts.map(lambda text: math.log1p(sum(weights.get(word, 0.0) for word in read(text)))).astype(float)

    return docs.withColumn("evidence", evidence("text"))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add score, the probability from 0 to 1 that a text is toxic; one row per input row.

    ``docs`` needs text and ``labelled`` text and toxic (0, 1 or null, which
    is left out).  A null text reads as an empty one.  Without labels of both
    kinds every score is the share of toxic labels, or 0.  A column score of
    ``docs`` is replaced.
    """
    labelled = labelled.filter("toxic is not null").select("text", "toxic")
    model = spelling_model(docs)
    weights = fit_words(labelled, model)
    # Evidence is rounded, so that few rows describe all labelled texts.
    level = F.round("evidence", 2).alias("level")
    levels = with_evidence(labelled, model, weights).groupBy(level).agg(F.sum(F.col("toxic").cast("long")), F.count("*")).collect()
    if not sum(row[1] for row in levels):
        return docs.withColumn("score", F.lit(0.0))
    slope, offset = fit_curve(*np.array([tuple(row) for row in levels], float).T)
    return with_evidence(docs, model, weights).withColumn(
        "score", 1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))
    ).drop("evidence")
