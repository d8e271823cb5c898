"""Groups of fingerprints equal those found by comparing every two of them."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from snapseries.llm import simhash


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def smallest_linked(prints: dict[int, int], most: int) -> dict[int, int]:
    found, left = {}, sorted(prints)
    while left:
        group = [left.pop(0)]
        for one in group:
            near = [other for other in left if (prints[one] ^ prints[other]).bit_count() <= most]
            group += near
            left = [other for other in left if other not in near]
        found |= dict.fromkeys(group, min(group))
    return found


@pytest.mark.parametrize("part", [4000, 7])
def test_groups_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    pick, prints = random.Random(3), {}
    for doc_id in range(400):
        # Chains of up to four changed bits, and a dense group around one fingerprint.
        base = prints[pick.randrange(doc_id)] if doc_id > 100 else pick.getrandbits(64) if doc_id > 40 else 0
        for bit in pick.sample(range(64), pick.randint(0, 4)):
            base ^= 1 << bit
        prints[doc_id] = base
    rows = [(doc_id, signed(value), "x") for doc_id, value in prints.items()]
    docs = spark.createDataFrame(rows, "doc_id long, fingerprint long, component string")
    got = {row.doc_id: row.component_id for row in simhash.group_by_fingerprint(docs).collect()}
    assert got == smallest_linked(prints, 3)


def test_masks_leave_no_close_pair_apart():
    pick = np.random.default_rng(1)
    for likely in (0.5, 0.02):
        bits = np.hstack([pick.random((5000, 64)) < likely, np.ones((5000, 1), bool)]).astype(float)
        bits[:, 1] = bits[:, 0]
        for scale in (1, 1e6):
            masks = simhash.choose_masks(bits.T @ bits * scale, 3)
            for _ in range(2000):
                change = sum(1 << int(bit) for bit in pick.choice(64, 3, replace=False))
                assert any(not change & mask for mask in masks)


def test_fingerprints_of_texts(spark):
    texts = ["One two THREE four five", "one two", "É é", " ", "", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select(simhash.fingerprint()).collect()
    runs = [["one two three", "two three four", "three four five"], ["one two"], ["É é"], [], [], []]
    for (got,), own in zip(rows, runs):
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in own]
        assert got == signed(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))


def test_missing_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, 1), (7, 3), (7, 3), (None, -1), (2, 63)], "doc_id long, fingerprint long")
    got = sorted((row.fingerprint, row.component_id) for row in simhash.group_by_fingerprint(docs).collect() if row.fingerprint > 0)
    assert got == [(1, 7), (3, 7), (3, 7), (63, 2)]
    assert simhash.group_by_fingerprint(docs.limit(0)).count() == 0
