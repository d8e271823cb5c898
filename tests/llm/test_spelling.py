"""Spelling variants equal those found by comparing every two words."""

from __future__ import annotations

import random

from snapseries.llm.spelling import count_words, group_variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[first + (len(a) == len(b)) :] == b[first + 1 :])


def test_variants_equal_brute_force(spark):
    pick = random.Random(5)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(6, 9))): 10 ** pick.randint(0, 4) * 2 for _ in range(600)}
    rows = group_variants(spark.createDataFrame([(w, n, 1) for w, n in words.items()], "word string, n long, extra int")).collect()
    assert len(rows) == len(words)
    forms = {}
    for row in rows:
        near = [other for other in words if one_edit(row.word, other)]
        best = min(near, key=lambda other: (-words[other], other.encode()), default=None)
        forms[row.word] = best if best and words[best] >= 10 * words[row.word] else None
        assert (row.n_near, row.form, row.form_n) == (len(near), forms[row.word], words.get(forms[row.word]))
    for row in rows:
        root = row.word
        while forms[root]:
            root = forms[root]
        assert row.root == root
    assert sum(forms[forms[word]] is not None for word in words if forms[word]) > 20


def test_words_of_texts(spark):
    texts = ["Straßen-bahn STRAßEN kleiner", "straßen kleiner1kleiner", "short short", "", None, "onlyonce"]
    docs = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    assert {tuple(row) for row in count_words(docs).collect()} == {("straßen", 3), ("kleiner", 3)}
    assert group_variants(count_words(docs.limit(0))).count() == 0
