"""Quality rules judged per host: documents fail rules, hosts are judged by their shrunk failure rates.

A host with few documents says little about itself, so its failure rate is
drawn towards the rate of all hosts by a beta prior fitted to the hosts.
A host whose shrunk rate is far above what that prior expects loses all its
documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of anything but the space and the control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
NO_SYMBOLS = "[^#*$%&|<>]+"

#: Document rules beside the base rules, each a failure when true.
RULES = {
    "symbols": "10 * n_symbols > 3 * word_chars",
    "lines": "2 * n_dup_lines > n_lines",
}


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in ``words``.

    Each window becomes one long: its hash with the low bits replaced by its
    position, as many bits as the text's length needs.  Sorting the longs
    brings equal windows together.
    """

    def count(hashes: Column, low: Column) -> Column:
        high = F.bitwise_not(low)
        keys = F.transform(hashes, lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long")))
        return _bind(F.sort_array(keys), lambda k: _bind(starts(k, high, low), covered))

    def starts(keys: Column, high: Column, low: Column) -> Column:
        same = lambda key, j: F.get(keys, j).bitwiseXOR(key).bitwiseAND(high) == 0
        repeats = F.filter(keys, lambda key, i: same(key, i - 1) | same(key, i + 1))
        return F.sort_array(F.transform(repeats, lambda key: key.bitwiseAND(low)))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - start, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    none = F.lit(0).cast("long")
    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words)))) - 1
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return _bind(
        windows,
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(
            _bind(low_bits, lambda low: count(hashes, low))
        ),
    )


def text_figures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of the whole text.

    A null text has no words.  Columns of ``docs`` with these names are
    replaced; the text column goes.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.rlike(line, F.lit(WORD_CHARACTER)))
    figures = (
        docs.withColumn("__words", F.array_remove(F.split(whole, SPACES), ""))
        .withColumn("__lines", lines)
        .withColumn("word_chars", F.length(F.array_join("__words", "")).cast("long"))
        .withColumn("n_symbols", F.length(F.regexp_replace(whole, NO_SYMBOLS, "")).cast("long"))
    )
    return (
        figures.drop(text)
        .withColumn("n_words", F.size("__words").cast("long"))
        .withColumn("n_lines", F.size("__lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("n_repeat_words", repeated_words(F.col("__words")))
        .drop("__words", "__lines")
    )


def with_failures(figures: DataFrame) -> DataFrame:
    """Add base_failed (too short, or mostly repeated) and rule_failed (that or any further rule)."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    further = " or ".join(f"({rule})" for rule in RULES.values())
    return figures.withColumn("base_failed", base).withColumn("rule_failed", base | F.expr(further))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the hosts' failure rates by their mean and variance.

    ``hosts`` has n (documents) and failed.  Hosts count by their documents.
    The variance that sampling alone explains is taken off first; where
    nothing is left, the prior is as strong as the mean host's documents.
    """
    row = hosts.agg(
        F.sum("n").alias("n"),
        F.sum("failed").alias("failed"),
        F.count("*").alias("hosts"),
        F.sum(F.col("failed") * F.col("failed") / F.col("n")).alias("squares"),
    ).first()
    if not row["n"]:
        return 1.0, 1.0
    mean = min(max(row["failed"] / row["n"], 1e-6), 1 - 1e-6)
    between = row["squares"] / row["n"] - mean * mean - mean * (1 - mean) * row["hosts"] / row["n"]
    strength = mean * (1 - mean) / between - 1 if between > 0 else row["n"] / row["hosts"]
    strength = min(max(strength, 2.0), row["n"] / row["hosts"])
    return max(mean * strength, 1e-3), max((1 - mean) * strength, 1e-3)


def host_verdicts(judged: DataFrame, host: str, spread: float, most: float) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether that is usual for these hosts.

    Usual is up to ``spread`` standard deviations of the prior above its
    mean, and never more than ``most``.
    """
    hosts = judged.groupBy(host).agg(
        F.count("*").alias("n"), F.sum(F.col("rule_failed").cast("long")).alias("failed")
    )
    a, b = beta_prior(hosts)
    limit = min(a / (a + b) + spread * math.sqrt(a * b / (a + b + 1)) / (a + b), most)
    rate = (F.col("failed") + a) / (F.col("n") + a + b)
    return hosts.withColumn("host_rate", rate).withColumn("host_kept", rate <= limit)


def judge_documents(docs: DataFrame, host: str = "source", spread: float = 3.0, most: float = 0.5) -> DataFrame:
    """Text figures and verdict of every document; one row per input row.

    A document is kept when it passes the base rules and its host's shrunk
    failure rate is usual: within ``spread`` standard deviations of the rates
    that hosts have here, and at most ``most``.  Documents without a host are judged
    by the base rules alone.  Returns doc_id, the host and the figures.
    """
    rows = docs.select("doc_id", F.col(host).alias("host"), "text")
    judged = with_failures(text_figures(rows)).checkpoint()
    hosts = host_verdicts(judged.filter("host is not null"), "host", spread, most)
    kept = ~F.col("base_failed") & F.coalesce(F.col("host_kept"), F.lit(True))
    return judged.join(hosts.select("host", "host_rate", "host_kept"), "host", "left").withColumn("kept", kept)
