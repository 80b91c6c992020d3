"""Properties: parsers and tokenizer against plain-Python rules, and invariants of the analyses.

Generated strings are made up for the tests; they mix the characters the
parsers must accept with ones they must reject.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, spark_rows
from tablescope.functions import parse_date, parse_number, split_words
from tablescope.plans import books, overview, panels, patients, search, weather

BLANKS = "\t\n\x0b\x0c\r "
NUMBER = re.compile(r"[\t\n\x0b\x0c\r ]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0b\x0c\r ]*")
DATE = re.compile(r"[\t\n\x0b\x0c\r ]*([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[\t\n\x0b\x0c\r ]*")


def python_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return float(text.strip(BLANKS))


def python_date(text):
    m = DATE.fullmatch(text) if text is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


number_text = st.text(alphabet="0123456789+-.eE ,\tNaInfd", max_size=12)
date_text = st.one_of(
    st.builds(
        lambda y, m, d, pad: f"{pad}{y:04d}-{m}-{d}{pad}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " ", "\t"]),
    ),
    st.text(alphabet="0123456789-/. ", max_size=12),
)
line_text = st.text(
    alphabet=st.sampled_from(list("ab,é") + [chr(c) for c in (9, 10, 11, 12, 13, 28, 31, 32, 133, 160, 5760,
                                                                8192, 8202, 8232, 8233, 8239, 8287, 12288, 8203)]),
    max_size=20,
)


@settings(max_examples=5, deadline=None)
@given(st.lists(number_text, min_size=30, max_size=60))
def test_number_parser_matches_python_rule(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "c string").select(parse_number("c")).collect()]
    assert got == [python_number(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(date_text, min_size=30, max_size=60))
def test_date_parser_matches_python_rule(spark, values):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "c string").select(parse_date("c")).collect()]
    assert got == [python_date(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(line_text, min_size=20, max_size=40))
def test_tokens_match_str_split(spark, lines):
    got = [r[0] for r in spark.createDataFrame([(v,) for v in lines], "v string").select(split_words("v")).collect()]
    assert got == [line.split() for line in lines]


def test_invariants_on_dirty_tables(spark):
    folder = str(data_root() / "odd")
    row = search.search_cohort_overlap(spark, folder).first()
    assert search.search_cohort_union_all(spark, folder).count() == row["n_union_all"] == row["n_a"] + row["n_b"]
    assert search.search_cohort_intersection(spark, folder).count() == row["n_both"]
    assert search.search_cohort_difference(spark, folder).count() == row["n_a_only"]
    for r in overview.date_null_audit(spark, folder).collect():
        assert r["n_before"] == r["n_after"] + r["n_dropped"]
    counts = {r["label"]: r["n_rows"] for r in overview.table_row_counts(spark, folder).collect()}
    assert counts["weather"] == weather.weather_rows_per_date(spark, folder).agg(F.sum("n_rows")).first()[0]
    n_tokens = books.book_tokens(spark, folder).count()
    assert books.book_word_counts(spark, folder).agg(F.sum("n")).first()[0] == n_tokens
    dated = patients.patient_typed(spark, folder).where(F.col("confirmed_date").isNotNull()).count()
    assert patients.province_daily_cases(spark, folder).agg(F.sum("num_patients")).first()[0] == dated
    assert patients.patient_current_state(spark, folder).agg(F.sum("n_rows")).first()[0] == counts["patient_info"]


def test_results_do_not_depend_on_partitioning(spark, scratch):
    source = str(data_root() / "odd")
    folder = f"{scratch}/reshuffled"
    for t in ("patient_info", "weather", "search_trend", "book_lines", "stop_words"):
        df = spark.read.parquet(f"{source}/{t}.parquet")
        df.repartition(7, *df.columns[:1]).write.parquet(f"{folder}/{t}.parquet")
    for fn in (panels.monthly_province_panel, books.book_word_frequency_by_book, weather.weather_summary,
               patients.patient_current_state, search.search_period_quantiles_exact, overview.raw_type_audit):
        assert_same_rows(spark_rows(fn(spark, folder)), spark_rows(fn(spark, source)))
