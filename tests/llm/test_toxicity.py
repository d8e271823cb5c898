"""Disguised words are restored, and held-out texts are told apart.  All texts are made up for the test."""

import random

import numpy as np
import pytest

from snapseries.llm import toxicity

WORDS = "the river runs under stone bridges while people walk along green banks and talk about weather".split()
TEXTS = [" ".join(random.Random(i).choices(WORDS, k=40)) for i in range(300)]


@pytest.mark.parametrize("written", ["1d10t", "i d i o t", "idiooooot", "i.d.i.o.t", "!d!ot"])
def test_disguised_words_are_restored(written):
    counts = toxicity.letter_counts([*TEXTS, "idiot idiot"]) + 0.1
    read = toxicity.word_reader(np.log(counts / counts.sum(axis=2, keepdims=True)))
    assert "idiot" in read(f"you {written} there")


def reader(*words):
    counts = toxicity.letter_counts([*TEXTS, *words]) + 0.1
    plain = toxicity.plain_words([*TEXTS, *words])
    common = {word: np.log(n / plain.total()) for word, n in plain.items()}
    return toxicity.word_reader(np.log(counts / counts.sum(axis=2, keepdims=True)), common)


@pytest.mark.parametrize("written", ["a i d i o t", "y o u i d i o t", "i d i o t t a l k", "i d i i i o t", "you.1d10t"])
def test_gaps_may_end_a_word(written):
    assert "idiot" in reader("you are a idiot", "idiot idiot")(f"see {written}, there")


@pytest.mark.parametrize("written, word", [("a$$hole", "asshole"), ("id!!ot", "idiot"), ("idio+", "idiot"), ("1d10t!!!", "idiot")])
def test_symbols_stand_anywhere_in_a_word(written, word):
    assert word in reader("a hole", "asshole asshole idiot idiot")(f"you {written} there")


@pytest.mark.parametrize("written", ["id" + "i" * 60 + "ot", " ".join("you are a idiot and you talk".replace(" ", "")), "1d10t" + "-walk" * 5000])
def test_long_disguises_are_restored(written):
    assert "idiot" in reader("you are a idiot", "idiot idiot")(f"see {written}, there")


def test_unseen_texts_are_scored_by_their_restored_words(spark):
    rows = [(i, text + (" idiot" if i % 3 == 0 else ""), int(i % 3 == 0)) for i, text in enumerate(TEXTS)]
    labelled = spark.createDataFrame([*rows, (0, "odd", None)], "doc_id long, text string, toxic int")
    new = [(0, TEXTS[1]), (1, TEXTS[1] + " 1d10t"), (2, None), (3, ""), (4, "i d i o t " + TEXTS[2] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").limit(0).union(
        spark.createDataFrame([(i, t, 5) for i, t in new], "doc_id long, text string, score int")
    ).unionAll(labelled.selectExpr("doc_id + 10", "text", "toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labelled).filter("doc_id < 5").collect()}
    assert [scores[i] >= 0.5 for i in range(5)] == [False, True, False, False, True]


def test_no_labels_mean_no_toxicity(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert toxicity.score_toxicity(docs, spark.createDataFrame([], "text string, toxic int")).first()["score"] == 0
