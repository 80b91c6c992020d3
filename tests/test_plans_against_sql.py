"""Every analysis with reference SQL gives the same rows as DuckDB running that SQL.

Pairs are found by name: a plan function ``f`` is checked against the
constant ``F_SQL`` in the same module. Runs on the sf0.01 tables and on the
small copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect

import pytest

from conftest import assert_same_rows, data_root, duck, duck_rows, spark_rows
from tablescope.plans import (
    books, customers, export_log, mart, outbreak, overview, panels, patients, search, stations, streams, triangles, weather,
)

MODULES = (books, customers, export_log, mart, outbreak, overview, panels, patients, search, stations, triangles, weather)

# Results whose row order is part of the answer.
ORDERED = {"book_word_counts", "book_word_frequency", "book_content_word_frequency"}


def _pairs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sql = getattr(module, name.upper() + "_SQL", None)
            if sql is not None:
                yield pytest.param(fn, sql, id=name)


# Streaming jobs: their final table equals the batch answer.
STREAM_PAIRS = [
    pytest.param(streams.stream_province_daily_cases, patients.PROVINCE_DAILY_CASES_SQL, id="stream_province_daily_cases"),
    pytest.param(streams.stream_book_word_counts, books.BOOK_WORD_COUNTS_SQL, id="stream_book_word_counts"),
    pytest.param(streams.stream_daily_mean_temp, weather.DAILY_MEAN_TEMP_SQL, id="stream_daily_mean_temp"),
    pytest.param(streams.stream_patient_state_upsert, patients.PATIENT_STATE_SQL, id="stream_patient_state_upsert"),
    pytest.param(
        streams.stream_weather_station_day_dedup,
        weather.WEATHER_STATION_DAY_DEDUP_SQL,
        id="stream_weather_station_day_dedup",
    ),
    pytest.param(streams.stream_outbreak_alarm, streams.STREAM_OUTBREAK_ALARM_SQL, id="stream_outbreak_alarm"),
    pytest.param(streams.stream_case_weather, streams.STREAM_CASE_WEATHER_SQL, id="stream_case_weather"),
]

SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("fn, sql", list(_pairs()))
def test_plan_matches_sql(spark, fn, sql, scale):
    folder = str(data_root() / scale)
    got = spark_rows(fn(spark, folder))
    want = duck_rows(duck(folder), sql)
    assert_same_rows(got, want, ordered=fn.__name__ in ORDERED)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("fn, sql", STREAM_PAIRS)
def test_stream_matches_sql(spark, fn, sql, scale, scratch):
    folder = str(data_root() / scale)
    got = spark_rows(fn(spark, folder, output=f"{scratch}/out", checkpoint=f"{scratch}/cp"))
    want = duck_rows(duck(folder), sql)
    assert_same_rows(got, want)
