"""Quality rules judged for documents and for the hosts they come from.

Text rules (few words, repeated passages, symbols, repeated lines) are measured
per document. Their failures are then summed by host, each host's failure rate
is shrunk towards the corpus by a beta prior fitted to all hosts, and documents
of a host whose shrunk rate is too high are rejected with it. A host with few
documents is thereby judged by the corpus rather than by chance.

NULL text counts as empty and fails for having few words. Documents without a
host are judged on their own text alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import BLANKS, read_corpus, written

WINDOW = 5


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """Rule measures of each document's whole text, beside the columns in ``keep``.

    ``n_repeat_words`` counts the words inside five-word windows that occur
    more than once in the text. Windows are compared by a 64-bit hash.
    """
    text = F.coalesce("text", F.lit(""))
    has_word = f"[^{BLANKS}]"
    trimmed = F.btrim(text, F.lit(BLANKS))
    rows = docs.select(
        *keep,
        F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word)).alias("lines"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{BLANKS}]+")).alias("words"),
    )

    def window(i: Column) -> Column:
        return F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))

    no_longs = F.array().cast("array<bigint>")
    rows = rows.withColumn(
        "windows",
        F.when(F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), window)).otherwise(no_longs),
    )
    # Sorted by hash, a repeated window has an equal neighbour.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn(
        "ranked", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    )
    twin = F.transform(
        "ranked",
        lambda x, i: F.when(
            F.coalesce(F.get("ranked", i + 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.when(i > 0, F.get("ranked", i - 1)["h"]) == x["h"], F.lit(False)),
            x["i"],
        ),
    )
    rows = rows.withColumn("starts", F.sort_array(F.array_compact(twin)))
    covered = F.transform("starts", lambda x, i: F.least(F.coalesce(F.get("starts", i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    return rows.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(measured: DataFrame, host: str, failed: Column, max_rate: float) -> DataFrame:
    """Per host: documents, failures, failure rate shrunk by the fitted beta prior, and ``host_rejected``."""
    hosts = measured.filter(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("host_docs"), F.count_if(failed).alias("host_failures")
    )
    rate = F.col("host_failures") / F.col("host_docs")
    fit = hosts.agg(
        F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread"), F.avg(1 / F.col("host_docs")).alias("chance")
    ).first()
    mean = min(max(fit["mean"] or 0.0, 1e-3), 1 - 1e-3)
    # Method of moments. Rates of small hosts also differ by chance, which says nothing about hosts. Without any other
    # spread between hosts the prior weighs as much as 1,000 documents.
    spread = (fit["spread"] or 0.0) - mean * (1 - mean) * (fit["chance"] or 0.0)
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0) if spread > 0 else 1000.0
    shrunk = (F.col("host_failures") + mean * weight) / (F.col("host_docs") + weight)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_rejected", shrunk > max_rate)


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its measures, ``base_failed``, its host's shrunk rate, and ``kept``."""
    measured = measure(docs, "doc_id", host).withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    measured = written(measured, "quality-measures")
    failed = (
        F.col("base_failed")
        | (10 * F.col("n_symbols") > F.col("word_chars"))
        | (2 * F.col("n_dup_lines") > F.col("n_lines"))
    )
    verdicts = host_verdicts(measured, host, failed, max_rate)
    joined = measured.join(verdicts, host, "left")
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict of every document, hosts being the documents' sources."""
    judged = judge_documents(read_corpus(spark, data_dir, "documents"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
    return judged.select("doc_id", *columns)
