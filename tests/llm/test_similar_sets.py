"""Classes and links of near-duplicates against all pairs of small made-up texts."""

import random

import pytest

from snapseries.llm import similar_sets


@pytest.mark.parametrize("bucket", [200, 3])
def test_classes_match_all_pairs(spark, monkeypatch, bucket):
    monkeypatch.setattr(similar_sets, "BUCKET", bucket)
    rng = random.Random(1)
    texts = []
    for base in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        texts += [" ".join([*words[:99], f"end{k}"]) for k in range(4)] + [" ".join(words[:60])]
    texts += [texts[0], None, "", None, "one two", "one two"]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    rows = {r["doc_id"]: r for r in similar_sets.near_duplicates(docs, recall=0.999999).collect()}
    assert len(rows) == len(texts)
    for i in range(60):
        base = i - i % 5
        assert rows[i]["class_id"] == (i if i % 5 == 4 else base)
        assert rows[i]["n_links"] == (0 if i % 5 == 4 else 3)
    assert [rows[i]["class_id"] for i in range(60, 66)] == [0, 61, 62, 63, 64, 64]
    assert sum(r["first_of_class"] for r in rows.values()) == len({r["class_id"] for r in rows.values()})


def test_a_group_larger_than_a_bucket_counts_all_its_links(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BUCKET", 3)
    words = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(i, f"{words} end{i}") for i in range(40)], "doc_id long, text string")
    rows = similar_sets.near_duplicates(docs).collect()
    assert [(r["class_id"], r["n_links"]) for r in rows] == [(0, 39)] * 40


def test_recall_holds_where_all_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BUCKET", 1)
    rng = random.Random(2)
    texts = []
    for _ in range(300):
        words = [f"w{rng.randrange(10**6)}" for _ in range(200)]
        # Two close pairs, between which the similarity is just over the threshold.
        texts += [" ".join(words[:n]) for n in (200, 199, 163, 162)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    linked = similar_sets.near_duplicates(docs).filter("n_links = 3").count()
    assert linked >= 0.99 * len(texts)
