"""From raw documents to token ids: toxic texts, copies, repeated passages and benchmark text go first.

Each stage takes (spark, docs, root) and returns the documents that the next
one works on.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.llm import decontamination, jobs, pieces, repeats, similar_sets, toxicity
from snapseries.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    scored = toxicity.score_toxicity(docs, jobs.learning_rows(spark, root))
    return scored.filter("score < 0.5").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates."""
    return similar_sets.near_duplicates(docs).filter("first_of_class").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur more than once; texts without any stay as they are."""
    cut = repeats.remove_repeats(docs, repeats.WORDS)
    text = F.when(F.col("n_removed") > 0, F.decode("kept", "UTF-8")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents with too much benchmark text."""
    marked = decontamination.mark_contamination(docs, jobs.table(spark, root, "benchmark"))
    return marked.filter("not contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the piece ids of each text."""
    return pieces.encode(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; each result is written and read again."""
    docs, folder = jobs.table(spark, root, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
