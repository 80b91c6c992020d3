"""Validate, deduplicate and collapse raw records.

Validation tags every row with the names of the checks it fails and splits
the table into a typed clean table and a quarantine that keeps the raw text
and the reasons. Deduplication and state collapsing are two-stage
aggregates: identical rows are combined first (map-side), then folded per
key, so no key's rows are ever gathered in one place.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import is_blank, is_number_text, parse_date, parse_number
from ..sources.files import write_parquet
from .stats import mean

log = logging.getLogger(__name__)


def failed_checks(checks: dict[str, Column]) -> Column:
    """Array of the names of the checks that are true, in ascending order, each once."""
    return F.array_compact(F.array(*[F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name))
                                     for name in sorted(checks)]))


@dataclass
class Validated:
    """Result of a validation run: both written tables, read back, and their sizes."""

    clean: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def validate(
    spark: SparkSession,
    df: DataFrame,
    checks: dict[str, Column],
    typed,
    clean_path: str,
    quarantine_path: str,
) -> Validated:
    """Write rows passing every check, typed, to ``clean_path`` and the rest, raw with
    ``reasons``, to ``quarantine_path``; both folders must not exist.

    Clean plus quarantined rows equal the input rows; both counts are logged with their folders.
    """
    # The reasons come out of a one-element explode: a filter on a generated
    # column is not pushed below its generator, so each row's checks (regular
    # expressions and casts) run once instead of once in the filter and again
    # in the projection. The row count is unchanged.
    flagged = df.select("*", F.explode(F.array(failed_checks(checks))).alias("reasons"))
    passing = F.size("reasons") == F.lit(0)
    good, bad = typed(flagged.where(passing).drop("reasons")), flagged.where(~passing)
    for name, rows, path in (("clean", good, clean_path), ("quarantined", bad, quarantine_path)):
        written = Observation(name)
        write_parquet(rows.observe(written, F.count(F.lit(1)).alias("n")), path)
        log.info("%d %s rows in %s", written.get["n"], name, path)
    clean = spark.read.parquet(clean_path)
    quarantined = spark.read.parquet(quarantine_path)
    counts = clean.agg(F.count(F.lit(1)).alias("n")).select(F.lit("clean").alias("table"), "n").unionByName(
        quarantined.agg(F.count(F.lit(1)).alias("n")).select(F.lit("quarantined").alias("table"), "n")
    )
    return Validated(clean, quarantined, counts)


def patient_checks() -> dict[str, Column]:
    """Checks on raw patient rows, by name."""
    confirmed = F.col("confirmed_date")

    def invalid(c):
        return ~is_blank(c) & parse_date(c).isNull()

    return {
        "confirmed_date_missing": is_blank(confirmed),
        "confirmed_date_invalid": invalid(confirmed),
        "other_date_invalid": invalid("symptom_onset_date") | invalid("released_date") | invalid("deceased_date"),
        "province_missing": is_blank("province"),
    }


def weather_checks() -> dict[str, Column]:
    """Checks on raw weather rows, by name."""
    lo, hi = parse_number("min_temp"), parse_number("max_temp")
    return {
        "date_invalid": parse_date("date").isNull(),
        "avg_temp_missing": is_blank("avg_temp"),
        "avg_temp_invalid": ~is_blank("avg_temp") & ~is_number_text("avg_temp"),
        # NULL (not failing) unless both temperatures parse.
        "min_above_max": lo > hi,
    }


# States in order of progress; any other state text ranks below all of them.
STATE_PROGRESS = ("isolated", "released", "deceased")


def state_rank(state: Column | str) -> Column:
    """Sort key of a state: known states by progress, others below, greater text first."""
    s = F.col(state) if isinstance(state, str) else state
    level = F.lit(0)
    for i, name in enumerate(STATE_PROGRESS, start=1):
        level = F.when(s == F.lit(name), F.lit(i)).otherwise(level)
    return F.struct(level.alias("level"), s.alias("state"))


def furthest_state(state: Column | str, released: Column) -> Column:
    """Aggregate: furthest-along state, with the latest released date among rows in that state."""
    rank = state_rank(state)
    return F.max(F.struct(rank.alias("rank"), released.alias("released_date")))


def current_state(
    df: DataFrame, id_col: str = "patient_id", with_versions: bool = True, extra=()
) -> DataFrame:
    """One row per patient: ``(patient_id, state, released_date, n_rows[, n_versions], *extra)``.

    Verbatim repeats are combined first by grouping whole rows (NULL equal to
    NULL), which also counts distinct versions; the second aggregate folds the
    versions of each patient. ``extra`` are further aliased aggregates over a
    patient's versions (for example its smallest province), computed in the
    same pass.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    best = furthest_state("state", parse_date("released_date"))
    aggs = [best.alias("best"), F.sum("copies").alias("n_rows")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    extra = list(extra)
    folded = versions.groupBy(id_col).agg(*aggs, *extra)
    cols = [id_col, F.col("best.rank.state").alias("state"), F.col("best.released_date").alias("released_date"), "n_rows"]
    if with_versions:
        cols.append("n_versions")
    return folded.select(*cols, *[c for c in folded.columns if c not in {id_col, "best", "n_rows", "n_versions"}])


def distinct_readings(df: DataFrame) -> DataFrame:
    """``(code, date, t, k, province)``: each distinct parsed reading of a station-day.

    ``t`` is the parsed temperature (NULL is a reading of its own), ``k`` its
    rows and ``province`` the smallest province text among them.
    """
    typed = df.select(
        "code", parse_date("date").alias("date"), "province", parse_number("avg_temp").alias("t")
    ).where(F.col("date").isNotNull())
    return typed.groupBy("code", "date", "t").agg(F.count(F.lit(1)).alias("k"), F.min("province").alias("province"))


def fold_readings(readings: DataFrame) -> DataFrame:
    """One row per station-day from its distinct readings (see ``station_day_dedup``)."""
    return readings.groupBy("code", "date").agg(
        F.min("province").alias("province"),
        mean("t").alias("avg_temp"),
        F.sum("k").alias("n_rows"),
        F.count("t").alias("n_readings"),
    )


def station_day_dedup(df: DataFrame) -> DataFrame:
    """One reading per station and parsed day.

    ``(code, date, province, avg_temp, n_rows, n_readings)``: the mean of the
    distinct parsed temperatures (a verbatim repeat does not count twice),
    all rows, and the number of distinct readings. Two aggregates, both
    combined map-side: distinct readings, then the station-day fold.
    """
    return fold_readings(distinct_readings(df))


def station_coverage(df: DataFrame) -> DataFrame:
    """Per station, its reporting span and the days missing inside it.

    ``(code, province, first_date, last_date, n_days, n_missing_days)``.
    """
    days = (
        df.select("code", "province", parse_date("date").alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("code", "date")
        .agg(F.min("province").alias("province"))
    )
    return days.groupBy("code").agg(
        F.min("province").alias("province"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
    ).withColumn(
        "n_missing_days",
        (F.datediff("last_date", "first_date") + F.lit(1)).cast("bigint") - F.col("n_days"),
    )
