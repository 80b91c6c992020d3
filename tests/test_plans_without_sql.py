"""Analyses whose answers plain SQL cannot state: checked by brute force, bounds or round trips."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import data_root, duck
from tablescope.operators import graph
from tablescope.plans import books, overview, patients, search, weather
from tablescope.sources import PATIENT_COLUMNS, files, read_csv, text_schema, write_csv

SCALES = ("sf0.01", "odd")


def brute_force_depths(pairs, ids):
    """Breadth-first search from the roots over (child, parent) pairs, in plain Python."""
    links = {(c, p) for c, p in pairs if p is not None and p != c}
    children = defaultdict(set)
    has_link = set()
    nodes = set(ids)
    for c, p in links:
        children[p].add(c)
        has_link.add(c)
        nodes.add(p)
    best = {}
    level = {r: r for r in nodes - has_link}
    depth = 0
    while level:
        for node, root in level.items():
            best[node] = (depth, root)
        nxt = {}
        for node, root in level.items():
            for c in children[node]:
                if c not in best and (c not in nxt or root < nxt[c]):
                    nxt[c] = root
        level = nxt
        depth += 1
    return {i: best.get(i, (None, None)) for i in ids}


def test_chain_depth_small_graph(spark, scratch):
    # Made-up links: two roots, a node with two parents, a cycle, a self link and an outside source.
    rows = [("a", None), ("b", "a"), ("c", "b"), ("c", "x"), ("d", "c"), ("e", "f"), ("f", "e"),
            ("g", "g"), ("h", "e"), ("b", "a")]
    df = spark.createDataFrame(rows, "patient_id string, infected_by string")
    got = {r[0]: (r[1], r[2]) for r in graph.chain_depth(df, f"{scratch}/levels").collect()}
    small = graph.distance_to_root(
        graph.links_of(df, "patient_id", "infected_by"),
        df.select(F.col("patient_id").alias("id")).union(df.select("infected_by")).distinct().dropna(),
        f"{scratch}/shuffled",
    )
    assert {r["id"]: (r["depth"], r["root"]) for r in small.collect()} == {
        k: v for k, v in got.items() if v[0] is not None
    } | {"x": (0, "x")}
    assert got == {"a": (0, "a"), "b": (1, "a"), "c": (1, "x"), "d": (2, "x"), "e": (None, None),
                   "f": (None, None), "g": (0, "g"), "h": (None, None)}


def test_chain_plan_has_the_same_size_at_any_depth(spark, scratch):
    def scans(length):
        rows = [(str(i), str(i - 1) if i else None) for i in range(length)]
        df = spark.createDataFrame(rows, "patient_id string, infected_by string")
        found = graph.chain_depth(df, f"{scratch}/{length}")
        assert found.agg(F.max("depth")).first()[0] == length - 1
        return found._jdf.queryExecution().optimizedPlan().collectLeaves().size()

    assert scans(5) == scans(15)


@pytest.mark.parametrize("scale", SCALES)
def test_infection_chain_depth_matches_brute_force(spark, scale):
    folder = str(data_root() / scale)
    pairs = duck(folder).execute("SELECT patient_id, infected_by FROM patient_info").fetchall()
    want = brute_force_depths(pairs, {p for p, _ in pairs})
    got = {r[0]: (r[1], r[2]) for r in patients.infection_chain_depth(spark, folder).collect()}
    assert got == want


def rank_ok(sorted_values, value, prob, tol=0.01):
    """``value`` is observed and one of its ranks is within ``tol * n`` of ``ceil(prob * n)``."""
    n = len(sorted_values)
    target = math.ceil(prob * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n


@pytest.mark.parametrize("scale", SCALES)
def test_period_quantiles_within_rank_bound(spark, scale):
    folder = str(data_root() / scale)
    typed = search.search_typed(spark, folder).withColumn(
        "period", F.when(F.col("date") < F.lit("2020-01-01").cast("date"), "pre").when(F.col("date").isNotNull(), "post")
    )
    values = defaultdict(list)
    for r in typed.collect():
        for m in ("cold", "flu", "pneumonia", "coronavirus"):
            if r["period"] and r[m] is not None:
                values[(r["period"], m)].append(r[m])
    rows = search.search_period_quantiles(spark, folder).collect()
    assert len(rows) == 24
    for r in rows:
        vals = sorted(values[(r["period"], r["measure"])])
        assert rank_ok(vals, r["value"], r["prob"]), r


@pytest.mark.parametrize("scale", SCALES)
def test_province_quantiles_within_rank_bound(spark, scale):
    folder = str(data_root() / scale)
    typed = weather.weather_typed(spark, folder).select("province", "avg_temp").collect()
    values = defaultdict(list)
    provinces = set()
    for province, t in typed:
        provinces.add(province)
        if t is not None:
            values[province].append(t)
    rows = weather.weather_temp_quantiles_by_province(spark, folder).collect()
    assert len(rows) == 3 * len(provinces)
    for r in rows:
        vals = sorted(values[r["province"]])
        assert r["n_values"] == len(vals)
        assert rank_ok(vals, r["value"], r["prob"]), r


@pytest.mark.parametrize("scale", SCALES)
def test_approx_summary_matches_exact_except_quartile_ranks(spark, scale):
    folder = str(data_root() / scale)
    exact = {r["column_name"]: r for r in weather.weather_summary(spark, folder).collect()}
    approx = {r["column_name"]: r for r in weather.weather_summary_approx(spark, folder).collect()}
    assert set(exact) == set(approx) and len(exact) == 10
    typed = weather.weather_typed(spark, folder).collect()
    for name, e in exact.items():
        a = approx[name]
        for field in ("n", "min", "max", "min_text", "max_text"):
            assert a[field] == e[field]
        if e["mean"] is None:
            assert a["mean"] is None
        else:
            assert math.isclose(a["mean"], e["mean"], rel_tol=1e-9, abs_tol=1e-12)
        if name in ("code", "province"):
            continue
        vals = sorted(r[name] for r in typed if r[name] is not None) if name != "date" else []
        for field, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            if vals:
                assert rank_ok(vals, a[field], p), (name, field)


AWKWARD = [
    # Made-up values that a plain CSV round trip would change.
    ("", None, " pad ", 'a "quoted", multi\nline\r\nvalue', "back\\slash", "\\n", "  ", "x"),
    (None, "", "tab\there", "trailing ", "", None, "comma,", "y"),
]


def test_lossless_csv_round_trip_keeps_every_value(spark, scratch):
    cols = [f"c{i}" for i in range(8)]
    df = spark.createDataFrame(AWKWARD, text_schema(cols))
    write_csv(df, f"{scratch}/csv", lossless=True)
    back = read_csv(spark, f"{scratch}/csv", schema=text_schema(cols), lossless=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(AWKWARD, key=repr)


def test_csv_export_refuses_an_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a",)], "c string")
    write_csv(df, f"{scratch}/csv")
    with pytest.raises(Exception):
        write_csv(df, f"{scratch}/csv")


def test_single_csv_file_is_written_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "BLOCK", 100)
    columns = ("id", 'a "b", c')
    df = spark.range(0, 1000, 1, 8).select(F.col("id").alias(columns[0]), F.concat(F.lit("é, "), "id").alias(columns[1]))
    folder = f"{scratch}/one file"
    spark.sparkContext.setJobGroup(folder, "one CSV file")
    write_csv(df, folder, single_file=True)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in sorted(tracker.getJobIdsForGroup(folder))]
    tasks = [sum(tracker.getStageInfo(stage).numTasks for stage in job.stageIds) for job in jobs]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    done, name = sorted(n for n in os.listdir(folder) if not n.startswith("."))
    assert done == "_SUCCESS"
    size = os.path.getsize(f"{folder}/{name}")
    assert tasks[:2] == [1, 8]  # the header line, then the rows
    assert sum(tasks[2:]) == math.ceil(size / 100) > max(tasks[2:]) == 64
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        assert file.read().count("\n") == 1001
    back = read_csv(spark, folder)
    assert tuple(back.columns) == columns
    assert sorted(map(tuple, back.collect())) == sorted((str(i), f"é, {i}") for i in range(1000))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv(df, folder, single_file=True)
    assert os.path.getsize(f"{folder}/{name}") == size


@pytest.mark.parametrize("lossless", [False, True])
def test_single_csv_file_equals_the_one_written_by_one_task(spark, scratch, lossless):
    df = spark.createDataFrame(AWKWARD, text_schema([f"c{i}" for i in range(8)])).coalesce(1)
    for name, rows in (("all", df), ("none", df.where("false"))):
        written = []
        for single in (True, False):
            folder = f"{scratch}/{name}-{single}"
            write_csv(rows, folder, single_file=single, lossless=lossless)
            (part,) = Path(folder).glob("part-*")
            written.append(part.read_bytes())
        assert written[0] == written[1] and written[0].startswith((b"c0,c1", b'"c0","c1"'))


@pytest.mark.parametrize("scale", SCALES)
def test_patient_lossless_round_trip_is_identity(spark, scale, scratch):
    folder = str(data_root() / scale)
    back = patients.patient_csv_lossless_round_trip(spark, folder, out_dir=f"{scratch}/p")
    source = patients.raw_patients(spark, folder).select(*PATIENT_COLUMNS)
    assert back.count() == source.count()
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_text_round_trip_splits_embedded_line_breaks(spark, scratch):
    # Made-up lines, one holding line breaks of each kind.
    lines = spark.createDataFrame([(1, 1, "a\nb\r\nc\rd"), (1, 2, ""), (1, 3, "  e  ")], "book_id long, line_no int, value string")
    folder = f"{scratch}/book"
    lines.write.parquet(f"{folder}/book_lines.parquet")
    got = sorted(r[0] for r in books.book_text_round_trip(spark, folder, out_dir=f"{scratch}/txt").collect())
    assert got == sorted(["a", "b", "c", "d", "", "  e  "])


@pytest.mark.parametrize("scale", SCALES)
def test_validation_splits_every_row(spark, scale, scratch):
    folder = str(data_root() / scale)
    for validate, raw in ((patients.validate_patients, patients.raw_patients), (weather.validate_weather, weather.raw_weather)):
        out = validate(spark, folder, f"{scratch}/{validate.__name__}_clean", f"{scratch}/{validate.__name__}_bad")
        counts = {r["table"]: r["n"] for r in out.counts.collect()}
        assert counts["clean"] + counts["quarantined"] == raw(spark, folder).count()
        assert counts["quarantined"] == out.quarantined.count() > 0
        assert out.quarantined.where(F.size("reasons") == 0).count() == 0
        assert out.quarantined.columns == raw(spark, folder).columns + ["reasons"]
    clean = patients.validate_patients(spark, folder, f"{scratch}/pc2", f"{scratch}/pq2").clean
    assert dict(clean.dtypes)["confirmed_date"] == "date"
    assert clean.where(F.col("confirmed_date").isNull()).count() == 0


def test_preview_shows_first_rows_of_each_table(spark):
    folder = str(data_root() / "sf0.01")
    rows = overview.raw_table_preview(spark, folder, n=5).collect()
    by_table = defaultdict(list)
    for r in rows:
        by_table[r["table_name"]].append(json.loads(r["row"]))
    assert set(by_table) == set(overview.PREVIEW_TABLES)
    assert all(len(v) == 5 for v in by_table.values())
    assert set(by_table["search_trend"][0]) == {"date", "cold", "flu", "pneumonia", "coronavirus"}


def test_date_null_audit_also_returns_cleaned_dates(spark):
    folder = str(data_root() / "odd")
    audit, cleaned = overview.date_null_audit_with_cleaned(spark, folder)
    after = {r["label"]: r["n_after"] for r in audit.collect()}
    for label, dates in cleaned.items():
        assert dates.count() == after[label]
        assert dates.where(F.col(dates.columns[0]).isNull()).count() == 0
