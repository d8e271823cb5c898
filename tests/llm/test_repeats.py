"""Removed passages against a count of every window, with small windows on made-up texts."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from snapseries.llm import repeats


def brute(texts, split, window):
    units = [split(text or "") for text in texts]
    starts = Counter(tuple(u[i : i + window]) for u in units for i in range(len(u) - window + 1))
    for u in units:
        gone = {i + j for i in range(len(u) - window + 1) if starts[tuple(u[i : i + window])] > 1 for j in range(window)}
        yield len(u), len(gone), [x for i, x in enumerate(u) if i not in gone]


@pytest.mark.parametrize("shard_chars", [4_000_000, 500])
def test_repeated_word_windows_go(spark, monkeypatch, shard_chars):
    monkeypatch.setattr(repeats, "SHARD_CHARS", shard_chars)
    rng = random.Random(2)
    texts = [" ".join(rng.choices("a b c é x dd".split(" "), k=rng.randint(0, 60))) for _ in range(60)]
    texts += [texts[0], texts[1] + "\n", None, "", " ", "z " * 40, "a", "a"]
    kind = replace(repeats.WORDS, window=6, gram=3)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = sorted(repeats.remove_repeats(docs, kind).collect(), key=lambda r: r["doc_id"])
    assert len(rows) == len(texts)
    for row, (n, gone, rest) in zip(rows, brute(texts, repeats.SPACES.findall, 6)):
        assert (row["n_units"], row["n_removed"], bytes(row["kept"]).decode()) == (n, gone, " ".join(rest))
