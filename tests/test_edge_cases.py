"""Edge cases of parsing, statistics, set semantics, tokens, clamping and exact arithmetic.

All inputs here are small values made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tablescope.functions import clip, is_right_triangle, parse_date, parse_number, to_int
from tablescope.operators import align, compare, profile, stats, text


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_bad_text_becomes_null_and_mean_skips_it(spark):
    df = one_col(spark, ["1.5", "x", " 2.5 ", "NaN", "1.5d", "12,5", "", "NA", "n/a", "1e3", "-.5"], "c string")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    assert got == [1.5, None, 2.5, None, None, None, None, None, None, 1000.0, -0.5]
    mean = df.limit(2).agg(F.avg(parse_number("c"))).first()[0]
    assert mean == 1.5


def test_integer_cast_truncates_toward_zero(spark):
    df = spark.createDataFrame([(7.7,), (-7.7,), (1e20,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(to_int("x")).collect()] == [7, -7, None, None]
    assert spark.createDataFrame([("7.7",)], "x string").select(to_int("x")).first()[0] == 7


def test_dates_parse_strictly(spark):
    values = ["2020-1-5", "2020-02-30", " ", "2020/03/05", "05.03.2020", "2020", "2020-03-05 12:00",
              " 2020-03-05\t", None, "2020-12-31"]
    got = [r[0] for r in one_col(spark, values, "c string").select(parse_date("c")).collect()]
    assert got == [dt.date(2020, 1, 5), None, None, None, None, None, None, dt.date(2020, 3, 5), None,
                   dt.date(2020, 12, 31)]


CORR_ROWS = [(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (None, 9.0), (5.0, None)]


def test_correlation_null_policies(spark):
    df = spark.createDataFrame(CORR_ROWS, "a double, b double")
    drop = stats.corr_pairs(df, ["a", "b"], nulls="drop").first()["corr"]
    zero = stats.corr_pairs(df, ["a", "b"], nulls="zero").first()["corr"]
    assert round(drop, 6) == 0.993399
    assert round(zero, 6) == -0.620101


@pytest.mark.parametrize("rows", [[(1.0, 2.0), (1.0, 3.0)], [(1.0, 2.0)], []])
def test_correlation_of_constant_or_tiny_input_is_null(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double")
    assert stats.corr_pairs(df, ["a", "b"]).first()["corr"] is None


def test_period_corr_gives_null_for_a_flat_period_without_error(spark):
    df = spark.createDataFrame(
        [(dt.date(2019, 1, d), 1.0, float(d)) for d in range(1, 5)]
        + [(dt.date(2020, 1, d), float(d), float(d * d)) for d in range(1, 5)]
        + [(None, 3.0, 3.0)],
        "date date, a double, b double",
    )
    got = {r["period"]: r["corr"] for r in stats.period_corr(df, "date", ["a", "b"], "2020-01-01").collect()}
    assert got["pre"] is None and got["post"] > 0.9


def test_exact_quantiles_are_observed_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    long = stats.unpivot_values(df, ["x"])
    got = {r["prob"]: r["value"] for r in stats.exact_quantiles(long, ["measure"], (0.25, 0.5, 0.9)).collect()}
    assert got == {0.25: 1.0, 0.5: 2.0, 0.9: 4.0}


def test_exact_quantile_boundary_is_exact(spark):
    # 0.9 * 10 is 9.000000000000002 in floating point; the 9th value must still be chosen.
    df = one_col(spark, [float(i) for i in range(1, 11)], "x double")
    got = stats.exact_quantiles(stats.unpivot_values(df, ["x"]), ["measure"], (0.9,)).first()["value"]
    assert got == 9.0


def test_summary_of_text_column(spark):
    df = one_col(spark, ["7.5", None, "2.5"], "c string")
    row = profile.summarize(df).first()
    assert (row["n"], row["mean"], round(row["stddev"], 6)) == (2, 5.0, 3.535534)
    assert (row["q25"], row["q50"], row["q75"]) == (2.5, 2.5, 7.5)
    assert (row["min_text"], row["max_text"]) == ("2.5", "7.5")
    approx = profile.summarize(df, exact=False).first()
    assert (approx["q25"], approx["q50"], approx["q75"]) == (2.5, 2.5, 7.5)


def test_aggregates_tolerate_null_and_empty_input(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 2),), (None,), (dt.date(2020, 1, 1),)], "d date")
    row = profile.date_coverage(df, F.col("d"), "t").first()
    assert (row["min_date"], row["max_date"]) == (dt.date(2020, 1, 1), dt.date(2020, 1, 2))
    empty = spark.createDataFrame([], "d date")
    row = profile.date_coverage(empty, F.col("d"), "t").first()
    assert (row["min_date"], row["max_date"]) == (None, None)
    assert profile.row_counts({"t": empty}).first()["n_rows"] == 0
    dom = stats.dominance(spark.createDataFrame([], "a double, t double"), ["a"], "t").first()
    assert (dom["n_rows"], dom["n_exceeding"], dom["max_sum_minus_target"]) == (0, 0, None)


def test_key_sets_treat_null_as_a_value(spark):
    left = one_col(spark, [1, 1, 2, 2, None], "k int")
    right = one_col(spark, [1, None], "k int")
    row = compare.key_overlap(left, right, "k").first()
    assert (row["n_left"], row["n_right"], row["n_both"]) == (2 + 1, 2, 2)
    diff = [tuple(r) for r in compare.key_differences(left, right, "k", "l", "r").collect()]
    assert diff == [(2, "l")]


def test_inner_join_never_matches_null_keys(spark):
    left = one_col(spark, [1, 1, 2, 2, None], "k int").withColumn("x", F.lit(1))
    right = one_col(spark, [1, None], "k int").withColumn("y", F.lit(2))
    got = [r["k"] for r in align.align(left, right, ["k"]).collect()]
    assert got == [1, 1]


def test_cohorts_keep_null_measures_out_of_b(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (1.0, 2.0), (2.0, None), (0.0, 5.0), (3.0, 3.0)], "a double, b double"
    )
    in_a, in_b = F.col("a") >= 1, F.col("b") >= 3
    row = compare.cohort_overlap(df, in_a, in_b).first()
    assert tuple(row) == (4, 2, 6, 4, 1, 2)
    assert compare.cohort_union_all(df, in_a, in_b).count() == 6
    assert sorted(tuple(r) for r in compare.cohort_difference(df, in_a, in_b).collect()) == [(1.0, 2.0), (2.0, None)]
    assert [tuple(r) for r in compare.cohort_intersection(df, in_a, in_b).collect()] == [(3.0, 3.0)]


def test_tokens_follow_python_whitespace(spark):
    line = " The  the sea, sea 　"
    df = one_col(spark, [line], "value string")
    got = [r["token"] for r in text.tokens(df).orderBy("position").collect()]
    assert got == line.split()
    stops = one_col(spark, ["the", "the ", "x"], "value string")
    counts = text.top_words(text.word_counts(df, stop_words=stops), 25).collect()
    assert [(r["word"], r["n"]) for r in counts] == [("The", 1), ("sea", 1), ("sea,", 1)]


def test_tokens_match_str_split_on_every_whitespace_character(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    line = "a".join(spaces) + "b"
    df = one_col(spark, [line, "", "   "], "value string")
    got = [r["token"] for r in text.tokens(df).orderBy("position").collect()]
    assert got == line.split()


def test_word_counts_break_ties_by_code_point(spark):
    df = one_col(spark, ["b a B é z", "a b"], "value string")
    got = [(r["word"], r["n"]) for r in text.ranked(text.word_counts(df)).collect()]
    assert got == [("a", 2), ("b", 2), ("B", 1), ("z", 1), ("é", 1)]


def test_first_tokens_read_copies_in_turn(spark):
    rows = [(1, 2, "c d"), (1, 1, "a b"), (1, 1, "a b"), (2, 1, "e"), (0, 5, "   ")]
    df = spark.createDataFrame(rows, "book_id long, line_no int, value string")
    got = [(r["rank"], r["token"]) for r in text.first_tokens(df, ["book_id", "line_no"], 5).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "a"), (4, "b"), (5, "c")]


def test_top_words_by_group_ranks_without_gaps(spark):
    rows = [(1, 1, "x x y z"), (1, 2, "y"), (2, 1, "q")]
    df = spark.createDataFrame(rows, "book_id long, line_no int, value string")
    got = sorted(tuple(r) for r in text.top_words_by(df, "book_id", 2).collect())
    assert got == [(1, 1, "x", 2), (1, 2, "y", 2), (2, 1, "q", 1)]


def test_dominance_gaps_have_opposite_signs(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 1.0), (1.0, 1.0, 1.0, 9.0)], "a double, b double, c double, t double")
    row = stats.dominance(df, ["a", "b", "c"], "t").first()
    assert tuple(row) == (2, 1, 2.0, 2.0)


def test_clip_keeps_missing_values(spark):
    df = one_col(spark, [None, float("nan"), 1.5, 0.5, -0.5], "x double")
    got = [r[0] for r in df.select(clip("x")).collect()]
    assert got[0] is None and math.isnan(got[1]) and got[2:] == [1.0, 0.5, 0.0]


def test_right_triangle_is_exact(spark):
    big = 10**18
    rows = [(5, 4, 3), (0, 0, 0), (-3, 4, 5), (3 * big, 4 * big, 5 * big), (3, 6, 10), (None, 4, 5)]
    df = spark.createDataFrame(rows, "a long, b long, c long")
    got = [r[0] for r in df.select(is_right_triangle("a", "b", "c")).collect()]
    assert got == [False, True, True, True, False, None]


def test_exact_quantiles_agree_across_bucket_counts(spark):
    # Made-up values with repeats, spread over several groups and many distinct values.
    rows = [(g, float((i * 37) % 101) / 4) for g in ("a", "b") for i in range(500)] + [("c", 1.0)] * 3
    df = spark.createDataFrame(rows, "g string, x double")
    long = stats.unpivot_values(df, ["x"], keep=["g"])
    probs = (0.01, 0.25, 0.5, 0.9, 1.0)
    one = sorted(map(tuple, stats.exact_quantiles(long, ["g"], probs, buckets=1).collect()))
    many = sorted(map(tuple, stats.exact_quantiles(long, ["g"], probs, buckets=16).collect()))
    assert one == many
    for g in ("a", "b"):
        values = sorted(x for gg, x in rows if gg == g)
        for p in probs:
            want = next(v for i, v in enumerate(values) if (i + 1) >= p * len(values))
            got = next(r[3] for r in one if r[0] == g and r[2] == p)
            assert got == want


def test_inline_table_keeps_types_and_rows(spark):
    from tablescope.sources import inline_table

    df = inline_table(spark, [("Alice", 1, 8.9), ("Bob", 2, 3.3), ("Charlie", 3, 5.1)], ["name", "id", "rating"])
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("name", "string"), ("id", "int"), ("rating", "double")
    ]
    assert round(df.agg(F.avg("rating")).first()[0], 6) == 5.766667


def test_mean_is_exact_and_independent_of_order(spark):
    # Made-up readings whose exact mean, 6.6546875, lies on a 6-place rounding tie.
    values = [6.1] * 31 + [7.2] * 33
    df = spark.createDataFrame([(v,) for v in values], "x double")
    one = df.repartition(1).agg(stats.mean("x")).first()[0]
    many = df.repartition(7).agg(stats.mean("x")).first()[0]
    assert one == many
    from fractions import Fraction

    exact = float(sum(Fraction(v) for v in values) / len(values))
    assert one == exact
    huge = spark.createDataFrame([(1e30,), (3e30,)], "x double").agg(stats.mean("x")).first()[0]
    assert huge == 2e30



def test_current_state_orders_known_and_unknown_states(spark):
    from tablescope.operators import quality

    # Made-up patients: p1 progresses, p2 only has state texts outside the known three,
    # p3 was released twice with different dates, p4 is repeated verbatim.
    rows = [
        ("p1", "isolated", None), ("p1", "released", "2020-03-01"), ("p1", "deceased", None),
        ("p2", "Released", "2020-01-01"), ("p2", "etc", None),
        ("p3", "released", "2020-02-01"), ("p3", "released", "2020-2-9"), ("p3", "isolated", "2020-05-05"),
        ("p4", "isolated", None), ("p4", "isolated", None),
    ]
    df = spark.createDataFrame(rows, "patient_id string, state string, released_date string")
    got = {r["patient_id"]: tuple(r)[1:] for r in quality.current_state(df).collect()}
    assert got == {
        "p1": ("deceased", None, 3, 3),
        "p2": ("etc", None, 2, 2),
        "p3": ("released", dt.date(2020, 2, 9), 3, 3),
        "p4": ("isolated", None, 2, 1),
    }


def test_station_coverage_counts_missing_days(spark):
    from tablescope.operators import quality

    # Made-up station readings: s1 has a two-day gap and a repeated day, s2 one bad date only.
    rows = [("s1", "B", "2020-01-01"), ("s1", "A", "2020-01-04"), ("s1", "A", "2020-01-04"), ("s2", "C", "2020/01/01")]
    df = spark.createDataFrame(rows, "code string, province string, date string")
    got = [tuple(r) for r in quality.station_coverage(df).collect()]
    assert got == [("s1", "A", dt.date(2020, 1, 1), dt.date(2020, 1, 4), 2, 2)]


def test_cutoff_day_belongs_to_the_later_period(spark):
    df = spark.createDataFrame(
        [(dt.date(2019, 12, 31),), (dt.date(2020, 1, 1),), (None,)], "d date"
    )
    got = [r[0] for r in df.select(stats.period_of("d", "2020-01-01")).collect()]
    assert got == ["pre", "post", None]


def test_co_exceedance_skips_null_measures(spark):
    df = spark.createDataFrame([(1.0, 2.0, None), (1.5, None, 3.0), (0.5, 4.0, 4.0)], "a double, b double, c double")
    got = sorted(tuple(r)[:2] for r in compare.co_exceedance(df, [("a", "b"), ("a", "c"), ("b", "c")], 1.0).collect())
    assert got == [("a", "b"), ("a", "c"), ("b", "c")]


def test_first_tokens_of_a_blank_corpus_is_empty(spark):
    # Made-up blank lines only.
    df = spark.createDataFrame([(1, 1, ""), (1, 2, "   ")], "book_id long, line_no int, value string")
    assert text.first_tokens(df, ["book_id", "line_no"], 3).count() == 0


def test_mean_keeps_small_values(spark):
    df = spark.createDataFrame([(1e-13,), (3e-13,)], "x double")
    assert df.agg(stats.mean("x")).first()[0] == pytest.approx(2e-13)


def test_exact_quantiles_keep_the_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), ("a", 3.0)], "g string, value double")
    found = {(r["g"], r["value"]) for r in stats.exact_quantiles(df, ["g"], [0.5]).collect()}
    assert found == {(None, 1.0), ("a", 3.0)}


def test_lossless_csv_keeps_texts_like_the_null_marker(spark, scratch):
    from tablescope.sources import files

    rows = [("\\N",), ("\\\\N",), (None,), ("",), ("N",)]
    files.write_csv(spark.createDataFrame(rows, "x string"), f"{scratch}/csv", lossless=True)
    got = files.read_csv(spark, f"{scratch}/csv", files.text_schema(["x"]), lossless=True)
    assert sorted(map(repr, (r[0] for r in got.collect()))) == sorted(repr(r[0]) for r in rows)


def test_numbers_end_with_the_text_and_previews_show_nulls(spark):
    from tablescope.functions.parse import is_number_text
    from tablescope.operators.profile import preview

    df = spark.createDataFrame([("12 ", None)], "x string, y string")
    assert df.select(is_number_text("x")).first()[0] is False
    assert '"y":null' in preview(df, "t").first()["row"]
