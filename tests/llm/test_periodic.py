"""Runs of repeated phrases equal those found by trying every period at every place."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapseries.llm.periodic import collapse_repetitions, find_runs

phrases = st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 7)), max_size=4)


def every_run(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for at, equal in enumerate(same):
            if equal and start is None:
                start = at
            if not equal and start is not None:
                length = at - start + period
                if length >= max(6, 4 * period) and not any(
                    all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)
                ):
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(phrases)
def test_runs_equal_brute_force(parts):
    words = [word for phrase, times in parts for word in phrase * times]
    assert [tuple(run) for run in find_runs(np.array(words, np.int64), len(words)).tolist()] == every_run(words)


@pytest.mark.parametrize("period", [1, 3, 4096, 30_000])
def test_long_periods(period):
    words = np.concatenate([[-1], np.arange(130_000) % period])
    assert find_runs(words + 1, len(words)).tolist() == [[1, 130_000, period]]


def test_texts_keep_one_of_each_phrase(spark):
    texts = [
        ("a b " * 4 + "c", [(0, 8, 2)], "a b c"),
        ("x " + "no\t" * 6, [(1, 6, 1)], "x no"),
        ("no no no no no", [], "no no no no no"),
        ("no no no", [], "no no no"),
        ("", [], ""),
        (None, [], ""),
        ("é\u00a0b " * 5000, [(0, 5000, 1)], "é\u00a0b"),
    ]
    docs = spark.createDataFrame([(i, text, "kept") for i, (text, _, _) in enumerate(texts)] * 2, "id int, text string, runs string")
    rows = collapse_repetitions(docs).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert ([tuple(run) for run in row.runs], row.collapsed) == texts[row.id][1:]
    assert collapse_repetitions(docs.limit(0)).count() == 0
