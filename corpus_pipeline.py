"""From raw documents to packed training windows.

Each stage works on all that the one before it kept, and its result is written
as a table before the next begins:

1. quality: documents not graded good are dropped.
2. near_duplicates: one document of each class of near duplicates stays, the
   one with the smallest ``doc_id``. Documents without a ``doc_id`` all stay.
3. repeats: passages that also stand in a document with a smaller ``doc_id`` are
   cut out; documents of which nothing is left are dropped.
4. secrets: every secret in a text is replaced by a mark.
5. packing: the texts are tokenized and placed in windows of 1024 tokens.

All stages but the last return the columns they get, ``n_chars`` brought up to
date where a text has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm import grades, jaccard, packing, repeats, secrets
from tablescope.llm.tables import read_corpus, written


def _apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in ``document``, where no operator's own columns meet them."""
    return docs.select("doc_id", "text", F.struct(*(f"`{c}`" for c in docs.columns if c != "text")).alias("document"))


def _together(apart: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the ``text`` that ``apart`` now has."""

    def column(name: str) -> Column:
        old = F.col(f"document.`{name}`")
        return F.coalesce(F.length("text").cast("long"), old).alias(name) if name == "n_chars" else old

    return apart.select(*(F.col("text") if c == "text" else column(c) for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = grades.train(docs, read_corpus(spark, sf_dir, "labels"))
    return _together(grades.grade_documents(_apart(docs), model).filter("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    first = jaccard.similar_documents(docs).filter("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.union(docs.filter("doc_id IS NULL"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    kept = repeats.remove_repeats(_apart(docs)).filter("n_removed = 0 OR n_removed < n_bytes")
    return _together(kept.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))), docs)


def mark_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _together(secrets.redact_secrets(_apart(docs)), docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("secrets", mark_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed windows of the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
