"""Descendants along infection links against walking every chain. All graphs here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import duckdb

from conftest import data_root
from tablescope.operators.graph import descendants
from tablescope.plans.patients import infection_descendants


def walked(rows: list[tuple]) -> set[tuple]:
    source = {}
    for node, parent in rows:
        source.setdefault(node, None)
        if parent is not None and parent != node and (source[node] is None or parent < source[node]):
            source[node] = parent
    direct, total, far = Counter(), Counter(), Counter()
    for node in source:
        at, seen, steps = source[node], {node}, 1
        if at is not None:
            direct[at] += 1
        while at is not None and at not in seen:
            seen.add(at)
            total[at] += 1
            far[at] = max(far[at], steps)
            at, steps = source.get(at), steps + 1
    return {(node, direct[node], total[node], far[node]) for node in source}


def test_trees_long_chains_and_circles(spark, scratch):
    rng = random.Random(7)
    trees = [(f"t{i}", f"t{rng.randrange(i)}" if i and rng.random() < 0.9 else None) for i in range(300)]
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]  # its last source has no row of its own
    circles = [(f"r{size}-{i}", f"r{size}-{(i + 1) % size}") for size in (2, 3, 7) for i in range(size)]
    hanging = [(f"h{i}", rng.choice([f"r7-{rng.randrange(7)}", "r3-1", *(f"h{k}" for k in range(i))])) for i in range(60)]
    others = [("self", "self"), ("two", "t5"), ("two", "t3"), ("two", None), *trees[:20]]
    for name, rows in (("trees", trees + chain + others), ("circles", trees + chain + others + circles + hanging), ("none", [])):
        links = spark.createDataFrame(rows, "patient_id string, infected_by string").repartition(3)
        assert set(map(tuple, descendants(links, f"{scratch}/{name}").collect())) == walked(rows), name


def test_patient_table(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_root() / scale
        rows = duckdb.sql(f"SELECT patient_id, infected_by FROM '{folder}/patient_info.parquet'").fetchall()
        assert set(map(tuple, infection_descendants(spark, str(folder)).collect())) == walked(rows)
