"""Compressing vectors to short codes, one number for each of their parts.

Every part position has a codebook. It starts as the parts of the vectors with
the smallest ids and is refined in rounds: each part goes to its nearest entry,
and each entry moves to the mean of its parts.

The distances to all entries are taken over a lexicographic trie of the distinct
parts. Each level adds one dimension's share to the distances of the level above,
so parts with a common beginning share that work, and equal parts all of it. The
trie is walked depth first, a run of leaves at a time, so that only one run's
distances are held. Leaves take the nearest entry and add their part, times its
number of copies, to the entry's sum. Every task has a trie of its own parts, so
vectors are never shuffled.

Vectors are whole numbers; components beyond ``LARGEST`` are cut to it, so that
sums are exact. Rows take no part if ``vec_id`` or the vector is NULL, if the
vector holds NULL or non-finite components, or if it is not as long as that of
the smallest ``vec_id``. The number of parts must divide that length, or no row
takes part. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_corpus, written

PARTS, ENTRIES, ROUNDS = 16, 64, 2
LARGEST = 1 << 27
LEAVES = 4096


def trie_nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest of ``entries``, the first of equally near ones, and its squared distance, for each of ``parts``.

    ``parts`` are distinct and in lexicographic order.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(parts), LEAVES):
        leaves = parts[at : at + LEAVES]
        new, node = np.zeros(len(leaves), bool), np.zeros(len(leaves), np.int64)
        new[0], distances = True, np.zeros((1, len(entries)), np.int64)
        for level in range(parts.shape[1]):
            new[1:] |= leaves[1:, level] != leaves[:-1, level]
            first = np.flatnonzero(new)
            distances = distances[node[first]] + (leaves[first, level, None] - entries[:, level]) ** 2
            node = np.cumsum(new) - 1
        found.append((distances.argmin(axis=1), distances.min(axis=1)))
    return tuple(map(np.concatenate, zip(*found)))


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, how often each occurs, and where each row went."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))[: len(parts)]
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], np.bincount(place), place


@dataclass
class Codebooks:
    """Entries by part position: an array of (parts, entries, components of a part)."""

    entries: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers, one column for each part, and the squared distance of each vector to its entries."""
        codes, error = np.empty((len(vectors), len(self.entries)), np.uint8), np.zeros(len(vectors), np.int64)
        for position, (parts, entries) in enumerate(zip(self._parts(vectors), self.entries)):
            distinct, _, place = _distinct(parts)
            nearest, distance = trie_nearest(distinct, entries)
            codes[:, position] = nearest[place]
            error += distance[place]
        return codes, error

    def sums(self, vectors: np.ndarray) -> np.ndarray:
        """By part position and entry, the sum of the parts nearest to it, and in the last column their number."""
        found = np.zeros((*self.entries.shape[:2], self.entries.shape[2] + 1), np.int64)
        for position, (parts, entries) in enumerate(zip(self._parts(vectors), self.entries)):
            distinct, copies, _ = _distinct(parts)
            nearest, _ = trie_nearest(distinct, entries)
            np.add.at(found[position], nearest, np.column_stack([distinct * copies[:, None], copies]))
        return found

    def _parts(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.reshape(len(vectors), len(self.entries), -1).swapaxes(0, 1)

    def sha256(self) -> str:
        """Digest of all components, written as decimal numbers with commas between them."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for the ``vector`` column of ``vectors``, all of one length. None without vectors or if ``parts`` does not divide it."""
    first = [row["vector"] for row in vectors.orderBy("vec_id", "vector").limit(entries).select("vector").collect()]
    if not first or not first[0] or len(first[0]) % parts:
        return None
    books = Codebooks(np.array(first, np.int64).reshape(len(first), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):

        def add(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            sums = sum(books.sums(_matrix(batch.column("vector"))) for batch in batches if batch.num_rows)
            if isinstance(sums, np.ndarray):
                place = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "sum"])

        width = books.entries.shape[2] + 1
        sums = np.zeros(books.entries.shape[0] * books.entries.shape[1] * width, np.int64)
        summed = vectors.select("vector").mapInArrow(add, "place bigint, sum bigint").groupBy("place").agg(F.sum("sum").alias("sum"))
        for place, total in summed.collect():
            sums[place] = total
        sums = sums.reshape(*books.entries.shape[:2], width)
        counts = sums[..., -1:]
        books = Codebooks(np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books.entries))
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits for each part, and ``error``, its squared distance, for ``vector``."""
    kept = [c for c in vectors.columns if c not in ("vector", "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = books.encode(_matrix(batch.column(batch.num_columns - 1)))
            columns = [*batch.columns[:-1], pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "code", "error"])

    schema = vectors.select(*kept, F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    return vectors.select(*kept, "vector").mapInArrow(encode, schema)


def whole_vectors(rows: DataFrame, column: str, scale: float) -> DataFrame:
    """``rows`` that take part, with ``vector``: floor(``scale`` * x) of each component x of ``column``."""
    doubles = F.col(column).cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
    shortest = kept.orderBy("vec_id", column).select(F.size(column)).first()
    whole = F.transform(doubles, lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return kept.filter(F.size(column) == (shortest[0] if shortest else 0)).withColumn("vector", whole)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed by label, and a digest of the codebooks."""
    rows = whole_vectors(read_corpus(spark, data_dir, "embeddings"), "embedding", 256.0)
    vectors = written(rows.select("vec_id", "label", "vector"), "vectors")
    books = learn_codebooks(vectors)
    if books is None:
        return vectors.limit(0).selectExpr(
            "vec_id", "'' AS code", "0L AS error", "0L AS label_error", "'' AS codebooks_sha256"
        )
    coded = written(encode_vectors(vectors, books), "codes")
    by_label = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("own")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
