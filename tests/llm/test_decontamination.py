"""Benchmark passages found by the index against a search of every window."""

import random

import pytest

from snapseries.llm import decontamination
from snapseries.llm.decontamination import mark_contamination, words_of


def brute(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        wanted = words_of(passage)
        size = min(window, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [8_000_000, 100])
def test_hits_match_a_search_of_every_window(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["A", "b", "é", "d-e"]) for _ in range(n))
    items = [(str(i), text(rng.randint(1, 12) + 3)) for i in range(12)] + [("x", None), ("y", ""), ("z", "zebra")]
    docs = [(i, text(rng.randint(0, 200)), 7) for i in range(40)] + [(40, None, 7), (41, "", 7), (41, "a ZEBRA", 7)]
    got = mark_contamination(
        spark.createDataFrame(docs, "doc_id long, text string, n_hit int"),
        spark.createDataFrame(items, "item_id string, text string"), 5,
    ).collect()
    assert len(got) == len(docs)
    for row in got:
        assert (row["n_words"], row["n_hit"], row["items"]) == brute(row["text"], items, 5)
        assert row["contaminated"] == (row["n_hit"] > 0 and 20 * row["n_hit"] >= row["n_words"])


def test_an_empty_benchmark_marks_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = mark_contamination(docs, spark.createDataFrame([], "item_id string, text string")).first()
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)
