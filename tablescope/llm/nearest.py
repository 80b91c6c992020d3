"""Exact top-k search by inner product, pruned by segment statistics.

A vector is summarised by the mean and the deviation of each of its segments.
With these alone the distance of two vectors has a lower bound, and their inner
product an upper one: the sum over segments of length * (mean * mean +
deviation * deviation). Bounds are taken over few long segments first, then
over more and shorter ones, and exact products only for pairs that could still
enter a query's k best.

Queries and rows are dealt into blocks of bounded size, and every block of
queries meets every block of rows in a task of its own.

Vectors that are NULL or hold a NULL or non-finite component take no part.
Vectors of different lengths are never compared. Rows with the query's own
``vec_id`` are not its neighbours; other ties go to the smaller ``vec_id``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_corpus

SEGMENTS = (4, 16)
QUERIES_AT_ONCE = 64


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that their inner product bounds that of the vectors."""
    size = vectors.shape[1]
    starts = np.unique(np.linspace(0, size, min(segments, size), endpoint=False).astype(int))
    lengths = np.diff(np.append(starts, size))
    mean = np.add.reduceat(vectors, starts, axis=1) / lengths
    square = np.add.reduceat(vectors * vectors, starts, axis=1) / lengths
    deviation = np.sqrt(np.maximum(square - mean * mean, 0))
    return np.hstack([mean, deviation]) * np.sqrt(np.tile(lengths, 2))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int):
    """Query index, row index and product of each query's ``k`` best rows in the block."""
    by_level = [(segment_statistics(queries, s), segment_statistics(rows, s)) for s in SEGMENTS]
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(at, at + QUERIES_AT_ONCE)
        own = query_ids[part, None] == row_ids
        coarse_queries, coarse_rows = by_level[0]
        bound = np.where(own, -np.inf, coarse_queries[part] @ coarse_rows.T)
        # The k rows with the highest bounds give a product that others must reach.
        first = np.argpartition(-bound, min(k, len(rows)) - 1, axis=1)[:, :k]
        scores = np.einsum("qd,qkd->qk", queries[part], rows[first])
        scores[np.take_along_axis(own, first, axis=1)] = -np.inf
        least = scores.min(axis=1) if len(rows) >= k else np.full(len(scores), -np.inf)
        slack = 1e-9 * np.abs(bound, where=~own, out=np.zeros_like(bound)).max(initial=1) + 1e-3
        q, r = np.nonzero((bound >= least[:, None] - slack) & ~own)
        for fine_queries, fine_rows in by_level[1:]:
            keep = np.einsum("pd,pd->p", fine_queries[part][q], fine_rows[r]) >= least[q] - slack
            q, r = q[keep], r[keep]
        exact = np.einsum("pd,pd->p", queries[part][q], rows[r])
        order = np.lexsort((row_ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((q[rank < k] + at, r[rank < k], exact[rank < k]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = 1024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` rows of ``vectors`` with the highest product.

    Both tables hold ``vec_id`` and ``vector``, whole numbers as doubles; products
    are exact up to 2**53.
    """
    row_blocks, query_blocks = (max(1, -(-df.count() // block)) for df in (vectors, queries))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        salted = df.withColumn(own, F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int"))
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return salted.select("*", F.size("vector").alias("dim"), everywhere.alias(other))

    keys = ("dim", "query_block", "row_block")
    left = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy(*keys)
    right = dealt(vectors, "row_block", row_blocks, "query_block", query_blocks).groupBy(*keys)
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not asked.num_rows or not rows.num_rows:
            return schema.empty_table()

        def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            flat = table["vector"].combine_chunks().flatten().to_numpy()
            return flat.reshape(table.num_rows, -1), table["vec_id"].to_numpy()

        (query_vectors, query_ids), (row_vectors, row_ids) = unpacked(asked), unpacked(rows)
        if not query_vectors.shape[1]:
            return schema.empty_table()
        q, r, score = best_in_block(query_vectors, query_ids, row_vectors, row_ids, k)
        return pa.table([query_ids[q], row_ids[r], score.astype(np.int64)], schema=schema)

    best = left.cogroup(right).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest rows of every fiftieth embedding, components being floor(256 * x)."""
    rows = read_corpus(spark, data_dir, "embeddings").filter("vec_id IS NOT NULL AND embedding IS NOT NULL")
    doubles = F.col("embedding").cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(doubles, lambda x: F.floor(x * 256).cast("double"))
    vectors = rows.filter(F.coalesce(finite, F.lit(False))).select("vec_id", scaled.alias("vector"))
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
