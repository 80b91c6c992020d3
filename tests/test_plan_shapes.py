"""Physical plans have the intended shape: JVM-only, single scans, bounded sorts, pruned reads."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from conftest import data_root
from tablescope.plans import (
    books, customers, export_log, forecast, outbreak, overview, panels, patients, search, stations, triangles, weather,
)

# Analyses that write files when called; their plans are checked elsewhere.
WRITERS = {
    "patient_retype_round_trip",
    "patient_csv_lossless_round_trip",
    "book_text_round_trip",
    "patient_validation",
    "weather_validation",
    "validate_patients",
    "validate_weather",
    "infection_chain_depth",
    "infection_descendants",
    "patients_by_month_span",
    "date_null_audit_with_cleaned",
}
# Analyses that need more than column expressions.
WITH_PYTHON = {"weather_level_shifts"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def folder() -> str:
    return str(data_root() / "sf0.001")


def _analyses():
    for module in (books, customers, export_log, forecast, outbreak, overview, panels, patients, search, stations, triangles, weather):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in WRITERS | WITH_PYTHON:
                params = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
                if [p.name for p in params] == ["spark", "data_dir"]:
                    yield pytest.param(fn, id=name)


@pytest.mark.parametrize("fn", list(_analyses()))
def test_no_python_in_plans(spark, fn):
    text = plan_text(fn(spark, folder()))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "fn", [search.search_corr_matrix, search.search_period_corr, search.search_period_quantiles,
           search.search_dominance_stats, search.search_cohort_date_ranges]
)
def test_wide_aggregates_scan_once(spark, fn):
    scans = re.findall(r"^\(\d+\) Scan parquet", plan_text(fn(spark, folder())), flags=re.MULTILINE)
    assert len(scans) == 1


def test_top_k_is_a_bounded_sort(spark):
    for fn in (books.book_word_frequency, books.book_content_word_frequency):
        assert "TakeOrderedAndProject" in plan_text(fn(spark, folder()))


def test_per_book_top_k_limits_before_the_shuffle(spark):
    text = plan_text(books.book_word_frequency_by_book(spark, folder()))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_stop_words_are_broadcast_to_an_anti_join(spark):
    text = plan_text(books.book_content_word_frequency(spark, folder()))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text


def test_first_tokens_sort_only_k_lines(spark):
    text = plan_text(books.book_first_tokens(spark, folder()))
    assert "TakeOrderedAndProject" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(weather.weather_mean_temp(spark, folder()))
    assert "ReadSchema: struct<avg_temp:string>" in text
    text = plan_text(panels.monthly_province_panel(spark, folder()))
    assert "ReadSchema: struct<province:string,confirmed_date:string>" in text


def test_roll_ups_combine_before_the_shuffle(spark):
    text = plan_text(panels.monthly_province_panel(spark, folder()))
    assert "partial_count" in text and "partial_avg" in text


def test_filters_on_the_validated_table_reach_the_scan(spark, scratch):
    from pyspark.sql import functions as F

    out = weather.validate_weather(spark, folder(), f"{scratch}/clean", f"{scratch}/bad")
    text = plan_text(out.clean.where(F.col("date") >= F.lit("2020-01-01").cast("date")))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2020-01-01)]" in text


def test_exact_summary_reads_the_table_once_more_for_its_quartiles(spark):
    """Counts for the quartiles are written when the summary is called; what is left scans the table once."""
    text = plan_text(weather.weather_summary(spark, folder()))
    assert len(re.findall(r"Location: .*weather\.parquet", text)) == 1


@pytest.mark.parametrize(
    "plan, table",
    [
        (export_log.export_latest_weather, "weather"),
        (stations.weather_level_shifts, "weather"),
        (forecast.case_forecast_backtest, "weather"),
        (forecast.case_forecast_backtest, "patient_info"),
    ],
)
def test_rows_that_hardly_repeat_are_shuffled_before_they_are_grouped(spark, plan, table):
    """Grouping them where they are read would hold nearly every row of a task in memory."""
    lines = plan(spark, str(data_root() / "sf0.001"))._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and f"/{table}.parquet" in line]
    assert scans
    for scan in scans:
        shuffle = max(i for i in range(scan) if "Exchange hashpartitioning" in lines[i])
        assert "REPARTITION_BY_NUM" in lines[shuffle]
        assert not any("Aggregate" in line for line in lines[shuffle:scan])
