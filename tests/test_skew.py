"""Analyses stay correct when one key holds a large share of the rows.

The skewed patient table is derived from the small dirty sample with Spark:
every row is copied once more under a new id, in one province, infected by
one single patient, so that province and that source hold about half of all
rows and links.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck, duck_rows, spark_rows
from test_plans_without_sql import brute_force_depths
from tablescope.plans import panels, patients, weather


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    source = data_root() / "odd"
    folder = tmp_path_factory.mktemp("skewed")
    raw = spark.read.parquet(str(source / "patient_info.parquet"))
    spreader = raw.select("patient_id").orderBy("patient_id").first()[0]
    copies = raw.withColumns(
        {
            "patient_id": F.concat("patient_id", F.lit("-copy")),
            "province": F.lit("Varnholt"),
            "infected_by": F.lit(spreader),
        }
    )
    raw.unionByName(copies).write.parquet(str(folder / "patient_info.parquet"))
    for t in ("weather", "search_trend"):
        spark.read.parquet(str(source / f"{t}.parquet")).write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "fn, sql",
    [
        (panels.monthly_province_panel, panels.MONTHLY_PROVINCE_PANEL_SQL),
        (panels.daily_cases_search_panel, panels.DAILY_CASES_SEARCH_PANEL_SQL),
        (patients.province_daily_cases, patients.PROVINCE_DAILY_CASES_SQL),
        (patients.patient_current_state, patients.PATIENT_CURRENT_STATE_SQL),
        (weather.weather_station_day_dedup, weather.WEATHER_STATION_DAY_DEDUP_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_hot_keys_give_the_same_answer(spark, skewed, fn, sql):
    assert_same_rows(spark_rows(fn(spark, skewed)), duck_rows(duck(skewed), sql))


def test_super_spreader_chains(spark, skewed, scratch):
    from tablescope.operators import graph

    pairs = duck(skewed).execute("SELECT patient_id, infected_by FROM patient_info").fetchall()
    want = brute_force_depths(pairs, {p for p, _ in pairs})
    df = spark.read.parquet(str(Path(skewed) / "patient_info.parquet")).select("patient_id", "infected_by")
    links = graph.links_of(df, "patient_id", "infected_by")
    ids = df.select(F.col("patient_id").alias("id")).distinct()
    nodes = ids.unionByName(links.select(F.col("parent").alias("id"))).distinct()
    found = graph.distance_to_root(links, nodes, f"{scratch}/levels")
    got = {r["id"]: (r["depth"], r["root"]) for r in found.collect()}
    assert {k: v for k, v in got.items() if k in want} == {k: v for k, v in want.items() if v[0] is not None}
