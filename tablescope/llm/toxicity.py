"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over the terms that
labelled toxic texts hold clearly more often than others do. A text's score is
the share of toxic ones among its ``NEIGHBOURS`` nearest examples, each with a
vote that falls steeply with its distance. Besides these votes stands a small
one at the rate of texts without such terms, so that faint likeness says little.

The search is exact. Examples lie in blocks, and an inverted index keeps, for
every term, its largest weight in each block. From these follows the most that
any example of a block can score. Blocks are opened from the most promising
one on, until no other can hold a nearer example.

The score depends on the text alone: equal texts have equal scores. NULL text
counts as empty. Without toxic and other examples, every score is the overall rate
of toxic examples, or 0 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .shingles import slices
from .tables import read_corpus, written
from .terms import text_terms

NEIGHBOURS, STEEPNESS, DOUBT = 10, 4, 0.5
BLOCK = 64
STRENGTH, LEAST_TEXTS, MOST_TERMS = 8.0, 6, 20_000
EVIDENCE = "toxicity double, examples array<struct<doc_id: bigint, toxic: boolean, similarity: double>>"


@dataclass
class ExampleIndex:
    """Labelled examples by term, with the largest weights in each block of ``BLOCK`` examples.

    ``terms`` holds the sorted hashes of the terms used and ``idf`` their weights. Entry ``i`` of ``owners``,
    ``places`` and ``weights`` says that an example has a term with a weight, by example.
    """

    terms: np.ndarray
    idf: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    base_rate: float
    blocks: int = field(init=False)

    def __post_init__(self):
        owners = np.repeat(np.arange(len(self.doc_ids)), np.diff(self.starts))
        self.blocks = -(-len(self.doc_ids) // BLOCK)
        keys = self.places * self.blocks + owners // BLOCK
        order = np.lexsort((self.weights, keys))
        last = np.flatnonzero(np.append(keys[order][1:] != keys[order][:-1], True)[: len(keys)])
        self._block, self._most = keys[order][last] % max(self.blocks, 1), self.weights[order][last]
        self._lists = np.searchsorted(keys[order][last], np.arange(len(self.terms) + 1) * self.blocks)

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine above 0, the first of equal ones, and their cosines."""
        lists = [slice(a, b) for a, b in zip(self._lists[places].tolist(), self._lists[places + 1].tolist())]
        holders = np.concatenate([self._block[s] for s in lists])
        most = np.concatenate([self._most[s] * w for s, w in zip(lists, weights.tolist())])
        bound = np.bincount(holders, most, self.blocks) * (1 + 1e-9)
        promising = np.argsort(-bound, kind="stable")
        promising = promising[: np.count_nonzero(bound)]
        query = np.zeros(len(self.terms))
        query[places] = weights
        best, cosine, opened, several = np.empty(0, np.int64), np.empty(0), 0, 4
        while opened < len(promising) and (len(best) < k or bound[promising[opened]] >= cosine[-1]):
            blocks = promising[opened : opened + several]
            opened, several = opened + several, 2 * several
            examples = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            examples = examples[examples < len(self.doc_ids)]
            begin, size = self.starts[examples], self.starts[examples + 1] - self.starts[examples]
            entry = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            found = np.bincount(np.repeat(np.arange(len(examples)), size), query[self.places[entry]] * self.weights[entry], len(examples))
            best, cosine = np.concatenate([best, examples]), np.concatenate([cosine, found])
            order = np.lexsort((best, -cosine))[:k]
            order = order[cosine[order] > 0]
            best, cosine = best[order], cosine[order]
        return best, cosine

    def score(self, cosine: np.ndarray, toxic: np.ndarray) -> float:
        votes = np.minimum(cosine, 1.0) ** STEEPNESS
        return float((votes @ toxic + DOUBT * self.base_rate) / (votes.sum() + DOUBT))


def _weighted(rows: np.ndarray, places: np.ndarray, counts: np.ndarray, idf: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF weights, each text's vector having length 1, and where each text's begin and the last one's end."""
    weights = (1 + np.log(counts)) * idf[places]
    length = np.sqrt(np.bincount(rows, weights * weights, texts))
    return weights / length[rows], np.searchsorted(rows, np.arange(texts + 1))


def _telling_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the terms that toxic examples hold more often than chance explains, and their IDF."""
    total, toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
    rate = toxic / max(total, 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, terms, _ = text_terms(part.column("text"))
                marked = part.column("toxic").to_numpy(zero_copy_only=False)[rows]
                terms, place = np.unique(terms, return_inverse=True)
                columns = terms.view(np.int64), np.bincount(place, minlength=len(terms)), np.bincount(place, marked, len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["term", "texts", "toxic"])

    counted = examples.select("text", "toxic").mapInArrow(count, "term bigint, texts bigint, toxic bigint")
    counted = counted.groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    surplus = (F.col("toxic") - F.col("texts") * rate) / F.sqrt(F.col("texts") * max(rate * (1 - rate), 1e-9))
    telling = counted.filter(F.col("texts") >= LEAST_TEXTS).withColumn("surplus", surplus).filter(F.col("surplus") >= STRENGTH)
    chosen = telling.orderBy(F.desc("surplus"), "term").limit(MOST_TERMS).toArrow()
    terms = chosen["term"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(terms)
    return terms[order], np.log(total / chosen["texts"].to_numpy()[order]) if total else np.empty(0)


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> ExampleIndex:
    """Index of at most ``sample`` labelled documents, chosen by a hash of their id.

    A document is toxic if any of its labels says so; NULL labels are left out. Of several texts under one id the
    first in order counts. At most ``MOST_TERMS`` terms are used, the most telling ones.
    """
    labelled = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    labelled = labelled.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(labelled), "doc_id")
    examples = written(texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "toxicity-examples")
    terms, idf = _telling_terms(examples)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, places, counts = text_terms(part.column("text"), terms)
                weights, starts = _weighted(rows, places, counts, idf, part.num_rows)
                pairs = list(zip(starts[:-1].tolist(), starts[1:].tolist()))
                columns = (pa.array([x[a:b].tobytes() for a, b in pairs], pa.binary()) for x in (places, weights))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), *columns], ["doc_id", "toxic", "places", "weights"])

    vectors = examples.select("doc_id", "toxic", "text").mapInArrow(indexed, "doc_id bigint, toxic boolean, places binary, weights binary")
    # Examples with the same terms lie together, which keeps the bounds of blocks close; so no id decides ties between texts.
    table = vectors.toArrow().sort_by([("places", "ascending"), ("weights", "ascending"), ("toxic", "ascending"), ("doc_id", "ascending")])
    toxic = table["toxic"].to_numpy().astype(bool)
    places = [np.frombuffer(x, np.int64) for x in table["places"].to_pylist()]
    sizes = np.array([len(x) for x in places], np.int64)
    plain = toxic[sizes == 0] if (sizes == 0).any() and len(terms) else toxic
    weights = np.frombuffer(b"".join(table["weights"].to_pylist()), np.float64)
    return ExampleIndex(
        terms, idf, table["doc_id"].to_numpy(), toxic, np.concatenate([[0], np.cumsum(sizes)]),
        np.concatenate([*places, np.empty(0, np.int64)]), weights, float(plain.mean()) if len(plain) else 0.0,
    )


def score_toxicity(docs: DataFrame, index: ExampleIndex, evidence: int = 3) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, and ``examples``, the ``evidence`` labelled documents nearest to the text.

    Columns of ``docs`` with these names are replaced. A text without telling terms has no examples.
    """
    kept = [c for c in docs.columns if c not in ("toxicity", "examples")]
    shared = docs.sparkSession.sparkContext.broadcast(index)
    schema = StructType([*docs.select(*kept).schema, *StructType.fromDDL(EVIDENCE)])
    found = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.bool_()), ("similarity", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                rows, places, counts = text_terms(part.column("text"), index.terms)
                weights, starts = _weighted(rows, places, counts, index.idf, part.num_rows)
                scores, examples = np.full(part.num_rows, index.base_rate), [[] for _ in range(part.num_rows)]
                for row in np.flatnonzero(np.diff(starts)).tolist():
                    own = slice(starts[row], starts[row + 1])
                    best, cosine = index.nearest(places[own], weights[own], NEIGHBOURS)
                    scores[row] = index.score(cosine, index.toxic[best])
                    some = zip(index.doc_ids[best[:evidence]].tolist(), index.toxic[best].tolist(), cosine.tolist())
                    examples[row] = [{"doc_id": i, "toxic": t, "similarity": s} for i, t, s in some]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array(examples, found)], schema.names)

    return docs.select(*kept).mapInArrow(scored, schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is in the fold whose labels are not learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of the documents."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    index = train(docs, read_corpus(spark, data_dir, "labels").filter(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, index).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
