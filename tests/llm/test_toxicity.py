"""Toxicity scores: exact neighbours, held-out accuracy and odd rows. All texts and labels here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablescope.llm import terms as terms_module
from tablescope.llm.terms import BEGINNINGS, text_terms
from tablescope.llm.toxicity import ExampleIndex, document_toxicity, score_toxicity, train

SCHEMA = "doc_id bigint, text string, examples string, toxic int"


def test_nearest_examples_match_all_cosines():
    rng = np.random.default_rng(4)
    for n_terms, n_examples in ((5, 40), (60, 1_000)):
        matrix = rng.random((n_examples, n_terms)) * (rng.random((n_examples, n_terms)) < 0.1)
        matrix[1::7] = matrix[0]
        owners, places = np.nonzero(matrix)
        starts = np.searchsorted(owners, np.arange(n_examples + 1))
        index = ExampleIndex(
            np.arange(n_terms, dtype=np.uint64), np.ones(n_terms), np.arange(n_examples), np.zeros(n_examples, bool),
            starts, places, matrix[owners, places], 0.1,
        )
        for query in matrix[:50] + 0.5 * matrix[50:100] if n_examples > 100 else matrix:
            some = np.flatnonzero(query)
            if len(some):
                best, cosine = index.nearest(some, query[some], 10)
                all_cosines = matrix @ query
                want = np.lexsort((np.arange(n_examples), -all_cosines.round(9)))[:10]
                want = want[all_cosines[want] > 0]
                np.testing.assert_allclose(cosine, all_cosines[want])
                np.testing.assert_allclose(all_cosines[best], all_cosines[want])


def test_terms_are_words_and_their_beginnings(monkeypatch):
    monkeypatch.setattr(terms_module, "PIECE", 50)
    rng = random.Random(5)
    words = ["Éa", "longerwords", "longerwording", "x1", "don't", "be"]
    texts = ["", None, *(" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(30)), "longerwords" * 30]
    rows, terms, counts = text_terms(pa.array(texts))
    for i, text in enumerate(texts):
        found = [w.encode() for w in re.findall(r"[\w]+", (text or "").lower())]
        if len(found) == 1 and len(found[0]) > 50:
            continue  # longer than a piece, so cut
        want = Counter((0, w) for w in found) + Counter((n, w[:n]) for w in found for n in BEGINNINGS if len(w) >= n)
        assert sorted(counts[rows == i]) == sorted(want.values())


@pytest.fixture(scope="module")
def labelled() -> list[tuple]:
    rng = random.Random(6)
    rows = []
    for i in range(1_500):
        words = ["".join(rng.choices("abcde", k=rng.randint(2, 6))) for _ in range(rng.randint(5, 60))]
        toxic = rng.random() < 0.2
        for _ in range(rng.randint(1, 4) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(("zounds", "vexatioun", "vexatious", "Vexatio!")))
        rows.append((i, " ".join(words), "clash", int(toxic)))
    return rows


def test_held_out_documents_are_told_apart(spark, scratch, labelled):
    docs = spark.createDataFrame([*labelled, (None, None, "", 1), (5_000, "", "", 1), labelled[3]], SCHEMA).repartition(5)
    docs.drop("toxic").write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", "toxic").write.parquet(f"{scratch}/labels.parquet")
    found = document_toxicity(spark, scratch).collect()
    assert len(found) == len(labelled) + 3
    toxic = {i: bool(t) for i, _, _, t in labelled}
    held = [r for r in found if r.held_out and r.doc_id in toxic]
    assert 200 < len(held) < 400
    assert np.mean([r.predicted == toxic[r.doc_id] for r in held]) > 0.99
    assert all(0 <= r.score <= 1 for r in found)


def test_evidence_and_odd_tables(spark, labelled):
    docs = spark.createDataFrame(labelled, SCHEMA)
    index = train(docs.drop("toxic"), docs)
    asked = spark.createDataFrame([(1, "So vexatious", "x", 0), (1, "So vexatious", "x", 0), (2, None, "x", 0)], SCHEMA)
    first, again, empty = score_toxicity(asked, index).orderBy("doc_id").collect()
    assert first == again and first.toxicity > 0.5 and len(first.examples) == 3 and all(e.toxic for e in first.examples)
    assert empty.toxicity < 0.1 and not empty.examples
    assert score_toxicity(docs.limit(0), index).count() == 0
    assert {r.toxicity for r in score_toxicity(asked, train(docs, docs.limit(0))).collect()} == {0.0}
    assert {r.toxicity for r in score_toxicity(asked, train(docs, docs.filter("toxic = 1"))).collect()} == {1.0}
