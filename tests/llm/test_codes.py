"""Vector codes against plain integer arithmetic, one part at a time. All vectors here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np

from tablescope.llm.codes import embedding_codes, trie_nearest

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, vector string"


def test_trie_distances_match_plain_ones():
    rng = np.random.default_rng(1)
    for size in (1, 7, 9_000):
        parts = np.unique(rng.integers(-20, 20, (size, 3)), axis=0)
        entries = rng.integers(-20, 20, (50, 3))
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        nearest, distance = trie_nearest(parts, entries)
        assert (nearest == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def coded(rows: list[tuple]) -> list[tuple]:
    """Expected rows, from the definition."""
    kept = [
        (i, [math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label, *_ in rows if v is not None and len(v) == 32 and all(x is not None and math.isfinite(x) for x in v)
    ]
    parts = {i: [v[p : p + 2] for p in range(0, 32, 2)] for i, v, _ in kept}
    books = [[parts[i][p] for i in sorted(parts)[:64]] for p in range(16)]

    def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            own = {}
            for part in parts.values():
                own.setdefault(nearest(part[p], book)[1], []).append(part[p])
            books[p] = [[sum(x) // len(own[k]) for x in zip(*own[k])] if k in own else entry for k, entry in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found, by_label = [], Counter()
    for i, _, label in kept:
        best = [nearest(part, book) for part, book in zip(parts[i], books)]
        error = sum(distance for distance, _ in best)
        by_label[label] += error
        found.append((i, "".join(f"{k:02x}" for _, k in best), error, label))
    return sorted((i, code, error, by_label[label], digest) for i, code, error, label in found)


def test_codes_match_plain_arithmetic(spark, scratch):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(32)], rng.choice((1, 2, None)), "clash", "clash") for i in range(300)]
    rows += [(i, rows[5][1], 1, "", "") for i in range(300, 400)]
    rows += [(400, None, 1, "", ""), (401, [None] * 32, 1, "", ""), (402, [math.nan] * 32, 1, "", ""), (403, [math.inf] * 32, 2, "", ""), (404, [0.5] * 3, 2, "", "")]
    for name, some in (("many", rows), ("few", rows[:9]), ("unusable", rows[-4:-1]), ("none", [])):
        folder = f"{scratch}/{name}"
        spark.createDataFrame(some, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
        assert sorted(map(tuple, embedding_codes(spark, folder).collect())) == coded(some), name
