"""Group words that differ by one letter under their common spelling.

Of two words at one edit, the shorter (or first) gives two chunks, its halves.
The edit leaves one of them whole in the other word, moved by their difference
in length at most.  So the other word only gives the grams that stand where
such a chunk can be, and an equal join of chunks and grams finds every pair;
the edit distance then confirms it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A common spelling is found so many times as often as its variant.
TIMES = 10


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """Words of ``shortest`` letters or more that occur ``least`` times or more, as (word, n).

    Words are runs of Latin letters, with A to Z in lower case.  A null or
    empty text has none.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{shortest},}}"), F.lit(0))
    return (
        docs.select(F.explode(runs).alias("word"))
        .groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n"))
        .filter(F.col("n") >= least)
    )


def halves(word: str, length: Column) -> Column:
    """The two parts of ``word`` that match the halves of a word of ``length`` letters one edit away."""
    half, rest = F.floor(length / 2).cast("int"), F.ceil(length / 2).cast("int")
    return F.array(
        *(F.struct(length.alias("length"), F.lit(at).alias("at"), part.alias("chunk"))
          for at, part in enumerate([F.left(word, half), F.right(word, rest)]))
    )


def near_words(words: DataFrame) -> DataFrame:
    """Every two words at one inserted, deleted or replaced letter, once each, as (a, a_n, b, b_n).

    ``words`` has distinct words of two letters or more with their count n.
    """
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.inline(halves("word", size)))
    grams = words.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"), F.inline(F.concat(halves("word", size), halves("word", size - 1)))
    )
    half = F.floor(F.col("length") / 2).cast("int")
    # Words of equal length meet from both sides, and where both chunks are whole twice.
    once = ((F.length("b") > F.col("length")) | (F.col("a") < F.col("b"))) & (
        (F.col("at") == 0) | (F.left("a", half) != F.left("b", half))
    )
    return (
        chunks.join(grams, ["length", "at", "chunk"])
        .filter(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n")
    )


def follow(forms: DataFrame) -> DataFrame:
    """The last word that each word of ``forms`` (word, form) leads to, as (word, root)."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        if roots.filter("moved").isEmpty():
            return roots.drop("moved")


def group_variants(words: DataFrame) -> DataFrame:
    """Add n_near, form, form_n and root to ``words`` (word, n); one row per word.

    ``n_near`` counts the words at one edit.  ``form`` is the most frequent
    of them, the first in code-point order among equals, if it occurs
    ``TIMES`` times as often as the word or more; else null.  ``root`` is
    where following forms ends, the word itself without one.
    """
    words = words.select("word", "n").checkpoint()
    side = lambda word, n, near, near_n: F.struct(
        F.col(word).alias("word"), F.when(F.col(near_n) >= TIMES * F.col(n), F.struct((-F.col(near_n)).alias("n"), F.col(near).alias("word"))).alias("form")
    )
    near = (
        near_words(words)
        .select(F.inline(F.array(side("a", "a_n", "b", "b_n"), side("b", "b_n", "a", "a_n"))))
        .groupBy("word").agg(F.count("*").alias("n_near"), F.min("form").alias("best"))
        .select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))
        .checkpoint()
    )
    roots = follow(near.filter("form is not null"))
    return (
        words.join(near, "word", "left").join(roots, "word", "left")
        .withColumns({"n_near": F.coalesce("n_near", F.lit(0)), "root": F.coalesce("root", "word")})
    )
