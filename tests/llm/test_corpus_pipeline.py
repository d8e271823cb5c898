"""The whole pipeline over small tables with planted cases.  All texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from snapseries.session import prepare


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_planted_cases_go_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    clean = [" ".join(words(80)) for _ in range(60)]
    shared, item = " ".join(words(50)), " ".join(words(20))
    texts = [t + (" idiot" if i < 20 else "") for i, t in enumerate(clean)]
    texts += [clean[30], clean[31] + " end", f"{clean[32][:90]} {shared}", f"other {shared} words", f"about {item}", None, ""]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    root = str(tmp_path)
    for name, rows, schema in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", [(i, 1, int(i < 20)) for i in range(60)], "doc_id long, quality int, toxic int"),
        ("benchmark", [("b", item)], "item_id string, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    left = {r["doc_id"]: r for r in corpus_pipeline.run(spark, root).collect()}
    assert sorted(left) == [*range(20, 60), 62, 63, 65, 66]
    assert left[63]["text"] == "other words" and left[25]["text"] == clean[25]
    assert all(bool(r["ids"]) == bool(r["text"]) for r in left.values())


def test_long_texts_reach_python_a_few_at_a_time(spark):
    def count(frames):
        yield from (frame.assign(n=len(frame))[["n"]] for frame in frames)

    texts = prepare(spark).range(0, 60, numPartitions=1).selectExpr("repeat('long text ', 50000) as text")
    sizes = [row["n"] for row in texts.mapInPandas(count, "n long").collect()]
    assert len(sizes) == 60 and max(sizes) <= 15
