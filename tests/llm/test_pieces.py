"""Piece ids against the SentencePiece library, and exact round trips."""

import os

import pyarrow as pa
import pytest
import sentencepiece

from snapseries.llm import pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [
    "The quick brown fox, and  two   spaces.\nNew line \n\n end ", "unbelievable thndorthe ertionnt ándoñ größe", "",
    None, " ", "\n", "日本語 🙂 \x01 <s> ▁", "a" * 50, "aaa aaa aaa", "x" * 30 + " $&#\t{}", "The quick " * 500, "ab" * 20_000,
]


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the piece model in TOKENIZER_DIR")
@pytest.mark.parametrize("most", [0, 8, 50_000])
def test_ids_match_the_library_and_decode_to_the_text(spark, most):
    """Whether a word's ids come from the shared list or are found beside its text, they are the library's."""
    model, library = pieces.Model.load(PATH), sentencepiece.SentencePieceProcessor(model_file=PATH)
    assert not any("▁" in piece.lstrip("▁") or "\n" in piece for piece, _, _ in model.pieces)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = pieces.encode(docs, model, most).withColumn("back", pieces.decode(model)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["back"] == (row["text"] or "").replace("▁", " ")


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the piece model in TOKENIZER_DIR")
@pytest.mark.parametrize("kept", [0, 300, 100_000])
def test_forgotten_words_are_merged_again(spark, kept):
    """The words are made up; each stands in a text of the first 200 and in a later one."""
    model, library = pieces.Model.load(PATH), sentencepiece.SentencePieceProcessor(model_file=PATH)
    docs = spark.createDataFrame([(i, f"wo{i % 350}rd ünd{i % 350}") for i in range(700)], "doc_id long, text string").coalesce(1)
    rows = pieces.encode(docs, model, 5, kept=kept).collect()
    assert len(rows) == 700 and all(row["ids"] == library.encode(row["text"]) for row in rows)


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the piece model in TOKENIZER_DIR")
def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode(docs, pieces.Model.load(PATH)).columns == ["doc_id", "text", "ids"]
    assert pieces.encode(docs, pieces.Model.load(PATH)).count() == 0


def test_texts_are_split_into_each_distinct_word_once():
    """Only distinct words become Python strings, however often they stand in the texts."""
    texts = pa.array(["left out", "a  b a", None, "", "\n", " a \n\nb ▁b\té🙂", "a " * 1_000]).slice(1)
    words, borders = pieces.split_words(texts)
    assert sorted(words.dictionary.to_pylist()) == sorted({"▁a", "▁▁b", "\n", "▁", "▁▁a", "b", "▁▁b\té🙂"})
    rows = [words.slice(at, end - at).to_pylist() for at, end in zip(borders, borders[1:])]
    assert rows == [
        ["▁a", "▁▁b", "▁a"], [], [], ["▁", "\n"], ["▁▁a", "▁", "\n", "\n", "b", "▁▁b\té🙂"], ["▁a"] * 1_000 + ["▁"],
    ]


def test_common_words_are_counted_over_all_texts(spark):
    docs = spark.createDataFrame([("b a",), (None,), ("c a\na",), ("b " + "x" * 40,), ("",), ("x" * 40,)], "text string")
    assert [row["word"] for row in pieces.common_words(docs, 3).collect()] == ["▁a", "▁b", "\n"]


@pytest.mark.parametrize("n", [0, 1, 5, 10, 11])
def test_rows_are_changed_a_few_at_a_time(n):
    seen = []

    def change(rows):
        seen.append(len(rows))
        return rows

    rows = pa.array(range(n), pa.int64())
    assert pieces.in_slices(rows, change, 5).equals(rows) and max(seen) <= 5


def test_words_merged_together_have_the_ids_of_words_merged_alone():
    """The model is made up: two of its pieces have equal scores, and the character c is no piece."""
    model = pieces.Model([("a", 300, -9.0), ("b", 301, -9.0), ("ab", 302, -1.0), ("ba", 303, -1.0), ("bc", 304, -2.0), ("aba", 305, -3.0)], 3)
    words = ["a", "c", "ab", "aba", "bab", "abc", "cbabc", "abababa", "é", "a🙂b", "cc", "bcbcab"]
    alone = pieces.long_merger(model)
    together = pieces.short_merger(model, pieces.pair_table(model))
    assert together(words) == {word: alone(word) for word in words}
    assert together([]) == {} and together(["bab"]) == {"bab": [303, 301]}
