"""Quality grades by ordinal regression on hashed text features.

Rated documents are graded 0 (toxic), 1 (poor) or 2 (good). One weight per
hashed feature gives a text its score, and ordered thresholds between the
grades turn the score into the probability of each grade or better (a
cumulative-link model with the logistic link). From these follow the expected
grade and the tail probability by which documents are selected.

Features are the distinct lower-case words without punctuation, the shapes of
words as written (letter runs shortened to one letter), and how often words
repeat. NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import BLANKS, read_corpus

BUCKETS = 1 << 18
GRADES = 3


def features(text: Column) -> Column:
    """Distinct feature numbers below ``BUCKETS`` of a text."""
    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS)), f"[{BLANKS}]+")
    plain = F.split(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))), r"[^\p{L}\p{N}]+")
    shapes = F.split(F.regexp_replace(F.regexp_replace(F.array_join(words, " "), r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), " ")
    variety = F.floor(10 * F.size(F.array_distinct(words)) / F.size(words)).cast("string")
    marked = F.concat(
        F.array_distinct(plain),
        F.transform(F.array_distinct(shapes), lambda s: F.concat(F.lit("shape "), s)),
        F.array(F.concat(F.lit("variety "), variety)),
    )
    return F.array_distinct(F.transform(marked, lambda f: F.pmod(F.hash(f), F.lit(BUCKETS))))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All feature numbers of a list column, and where each row's begin."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return pc.list_flatten(column).to_numpy(), np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, column: pa.Array) -> np.ndarray:
        """Per row, the probabilities of grade 1 or better, grade 2 or better, and so on."""
        if not len(column):
            return np.empty((0, len(self.thresholds)))
        numbers, starts = _flat(column)
        return _logistic(np.add.reduceat(self.weights[numbers], starts)[:, None] - self.thresholds)


def fit(
    column: pa.Array, grades: np.ndarray, least: float = 4.0, steps: int = 150, rate: float = 0.05, decay: float = 3e-4
) -> GradeModel:
    """Maximum-likelihood weights and thresholds, by gradient steps scaled per weight.

    A feature gets a weight only if, for some grade, the share of its texts that
    reach it differs by ``least`` standard errors; others would only add noise.
    """
    numbers, starts = _flat(column)
    rows = np.repeat(np.arange(len(grades)), np.diff(np.append(starts, len(numbers))))
    texts = np.bincount(numbers, minlength=BUCKETS)
    used = np.zeros(BUCKETS, bool)
    for reached in (grades >= g for g in range(1, GRADES)):
        surplus = np.bincount(numbers, (reached - reached.mean())[rows], BUCKETS)
        used |= np.abs(surplus) > least * reached.std() * np.sqrt(texts)
    used = used[numbers]
    numbers, rows = numbers[used], rows[used]
    at_least = np.array([(grades >= g).mean() for g in range(1, GRADES)]).clip(1e-3, 1 - 1e-3)
    cuts = np.maximum.accumulate(-np.log(at_least / (1 - at_least)) + np.arange(GRADES - 1) * 1e-3)
    weights, mean, square = np.zeros(BUCKETS), np.zeros(BUCKETS + GRADES - 1), np.zeros(BUCKETS + GRADES - 1)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[numbers], len(grades))
        tail = np.hstack([np.ones((len(grades), 1)), _logistic(score[:, None] - cuts), np.zeros((len(grades), 1))])
        slope = tail * (1 - tail)
        own = np.arange(len(grades))
        chance = np.maximum(tail[own, grades] - tail[own, grades + 1], 1e-9)
        upper, lower = slope[own, grades] / chance, slope[own, grades + 1] / chance
        by_cut = np.array([(upper * (grades == g) - lower * (grades == g - 1)).mean() for g in range(1, GRADES)])
        by_weight = np.bincount(numbers, (lower - upper)[rows], BUCKETS) / len(grades) + decay * weights
        gradient = np.concatenate([by_weight, by_cut])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, cuts = weights - move[:BUCKETS], np.maximum.accumulate(cuts - move[BUCKETS:])
    return GradeModel(weights, cuts)


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> GradeModel | None:
    """Model fitted to at most ``sample`` rated documents, chosen by a hash of their id.

    A document rated more than once takes its lowest grade, and of several texts
    under one id the first in order counts; incomplete ratings are left out. None
    without two different grades.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    rated = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
    rated = rated.groupBy("doc_id").agg(F.min(grade).alias("grade")).orderBy(F.xxhash64("doc_id")).limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(rated), "doc_id").groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    table = texts.select(features(F.col("text")).alias("features"), "grade").toArrow()
    grades = table["grade"].to_numpy().astype(np.int64)
    if len(np.unique(grades)) < 2:
        return None
    return fit(table["features"].combine_chunks(), grades)


def grade_documents(docs: DataFrame, model: GradeModel | None, least: float = 0.5) -> DataFrame:
    """``docs`` with ``expected_grade``, ``p_good`` and ``kept`` (``p_good`` of ``least`` or more).

    Without a model every document is kept and the other two are NULL.
    """
    docs = docs.drop("expected_grade", "p_good", "kept")
    if model is None:
        missing = F.lit(None).cast("double")
        return docs.withColumns({"expected_grade": missing, "p_good": missing, "kept": F.lit(True)})
    names = [*docs.columns, "expected_grade", "p_good"]

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = model.tails(batch.column(batch.num_columns - 1))
            scores = [pa.array(tails.sum(axis=1)), pa.array(np.ascontiguousarray(tails[:, -1]))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *scores], names)

    schema = docs.withColumns({"expected_grade": F.lit(0.0), "p_good": F.lit(0.0)}).schema
    scored = docs.select("*", features(F.col("text")).alias("features")).mapInArrow(graded, schema)
    return scored.withColumn("kept", F.col("p_good") >= least)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, probability of a good grade, and verdict of every document."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_corpus(spark, data_dir, "labels"))
    return grade_documents(docs, model).drop("text")
