"""Suffix arrays against sorted suffixes, and removed bytes against a count of every window of made-up texts."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from snapseries.llm import byte_repeats
from snapseries.llm.suffix_array import longest_matches, suffix_array


def test_suffixes_are_sorted_and_matched():
    rng = random.Random(1)
    for _ in range(2000):
        text = rng.choices(range(rng.randint(1, 5)), k=rng.randint(0, 25))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])

        def same(i, j):
            n = 0
            while max(i, j) + n < len(text) and text[i + n] == text[j + n] != 0:
                n += 1
            return n

        places = range(len(text))
        assert longest_matches(text) == [max((same(i, j) for j in places if j != i), default=0) for i in places]


@pytest.mark.parametrize("shard_chars, crowd", [(4_000_000, 1000), (400, 1000), (400, 3)])
def test_repeated_byte_windows_go(spark, monkeypatch, shard_chars, crowd):
    monkeypatch.setattr(byte_repeats, "SHARD_CHARS", shard_chars)
    monkeypatch.setattr(byte_repeats, "CROWD", crowd)
    monkeypatch.setattr(byte_repeats, "BATCH", 50)
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 90))) for _ in range(60)]
    texts += ["".join(rng.choices("ab", [9, 1], k=60)) for _ in range(20)]
    texts += [None, "", "z" * 50, "é" * 3, "é" * 3, texts[0], texts[1] + "b"]
    kind = replace(byte_repeats.BYTES, window=9, gram=4)
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)], "doc_id long, text string, kept int")
    rows = sorted(byte_repeats.remove_repeated_bytes(docs, kind).collect(), key=lambda r: r["doc_id"])
    units = [(text or "").encode() for text in texts]
    starts = Counter(u[i : i + 9] for u in units for i in range(len(u) - 8))
    assert len(rows) == len(texts)
    for row, u in zip(rows, units):
        gone = {i + j for i in range(len(u) - 8) if starts[u[i : i + 9]] > 1 for j in range(9)}
        spans = sum(i - 1 not in gone for i in gone)
        rest = bytes(byte for i, byte in enumerate(u) if i not in gone)
        assert (row["n_units"], row["n_removed"], row["n_spans"], bytes(row["kept"])) == (len(u), len(gone), spans, rest)


def test_no_documents(spark):
    assert byte_repeats.remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_working_copies_are_packed_tightly(spark):
    docs = spark.createDataFrame([(1, "a b c " * 100)], "doc_id long, text string")
    copies = [f for f in byte_repeats.remove_repeated_bytes(docs).inputFiles() if "byte-repeats" in f]
    assert copies and all(f.endswith(".zstd.parquet") for f in copies)
