"""Runs of the corpus operators over the landed tables of one folder.

Every job takes (spark, root), reads ``<root>/<table>.parquet`` in full and
returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapseries.llm import byte_repeats, decontamination, host_rules, pieces, repeats, sharding, simhash, similar_sets, toxicity, url_filter, warc
from snapseries.session import checkpoint_root, prepare, run_folder

URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, with the session ready for jobs that checkpoint."""
    checkpoint_root(prepare(spark))
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Text figures of every document and whether it and its host pass the quality rules."""
    judged = host_rules.judge_documents(table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "host_rate",
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of eight shards by its id, with its slot there."""
    return sharding.shard_documents(table(spark, root, "documents"), 8)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in deduplicated WARC archives, read back from them."""
    pages, folder = table(spark, root, "pages"), run_folder(spark, "warc")
    info = warc.write_archives(pages, folder)
    return warc.read_archives(spark, folder, info).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and whether that is too much."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return decontamination.mark_contamination(docs, table(spark, root, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def held_out() -> Column:
    """Every fifth document by its id; never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learning_rows(spark: SparkSession, root: str, most: int = 50_000) -> DataFrame:
    """Texts with their toxic label, without the held-out documents.

    Of more than ``most`` labels, about as many are drawn by a hash of the
    id.  So few can be sent to where the texts are read.
    """
    labels = table(spark, root, "labels").filter("toxic is not null").filter(~held_out()).select("doc_id", "toxic")
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), most))) < most
    return table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(labels.filter(drawn)), "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, learning_rows(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words without the passages of 35 words or more that occur elsewhere."""
    kept = repeats.remove_repeats(table(spark, root, "documents").select("doc_id", "text"), repeats.WORDS, digest=True)
    return kept.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.decode("kept", "UTF-8").alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document and how many different texts it is linked to."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return similar_sets.duplicate_classes(docs).select("doc_id", "class_id", "n_links")


def piece_model() -> pieces.Model:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return pieces.Model.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids, and whether they decode to its text again."""
    model = piece_model()
    docs = pieces.encode(table(spark, root, "documents").select("doc_id", "text"), model)
    same = pieces.decode(model) == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return docs.select("doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), same.alias("round_trip"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes without the strings of 200 bytes or more that occur elsewhere."""
    kept = byte_repeats.remove_repeated_bytes(table(spark, root, "documents").select("doc_id", "text"), digest=True)
    return kept.select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.decode("kept", "UTF-8").alias("kept_sha256")
    )


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the smallest id it is linked to by fingerprints that differ in three bits at most."""
    docs = table(spark, root, "documents").select("doc_id", simhash.fingerprint("text").alias("fingerprint")).checkpoint()
    return simhash.group_by_fingerprint(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
