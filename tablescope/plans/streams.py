"""Streaming jobs over the record tables, run until the available rows are processed.

Each function treats the named table's files in ``data_dir`` as the landing
folder, runs the stream with an available-now trigger and returns the current
result table. Output and checkpoint folders default to new folders under the
session's shared checkpoint folder; pass the same ones again to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.sql import date_sql, fold_sql
from ..operators import quality
from ..operators.temperature import PROVINCE_DAYS_SQL
from ..sources.scratch import new_folder
from ..sources.tables import table_path
from ..streaming import derived, jobs

# Files in one micro-batch, so that a failure repeats a batch and not the whole backlog.
FILES_PER_BATCH = 1000


def landing(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern to stream a table from.

    A table stored as one file beside the others streams from ``data_dir``
    matching its file name; a table stored as a folder of part files streams
    from that folder.
    """
    path = table_path(data_dir, table)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet"):
        return data_dir, f"{table}.parquet"
    return path, "*.parquet"


def _run(spark, data_dir, table, build, keys, name, output, checkpoint) -> DataFrame:
    output = output or new_folder(spark, f"{name}_out")
    checkpoint = checkpoint or new_folder(spark, f"{name}_checkpoint")
    rows = jobs.source(spark, *landing(spark, data_dir, table), files_per_batch=FILES_PER_BATCH)
    return jobs.run(spark, build(rows), keys, output, checkpoint)


def stream_province_daily_cases(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming ``(province, date, num_patients)`` over arriving patient rows."""
    return _run(spark, data_dir, "patient_info", jobs.province_daily_counts, ["province", "date"], "province_daily_cases", output, checkpoint)


def stream_book_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming ``(word, n)`` over arriving corpus lines."""
    return _run(spark, data_dir, "book_lines", jobs.word_counts, ["word"], "book_word_counts", output, checkpoint)


def stream_daily_mean_temp(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming ``(date, avg_temp, n_values)`` over arriving weather readings."""
    return _run(spark, data_dir, "weather", jobs.daily_mean_temp, ["date"], "daily_mean_temp", output, checkpoint)


def stream_weather_station_day_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming one current reading per station and day as readings and re-sends arrive.

    The stream keeps the distinct readings of each station-day; the result
    folds the current readings into one row per station-day.
    """
    readings = _run(
        spark, data_dir, "weather", jobs.station_day_readings, ["code", "date", "t"], "station_day", output, checkpoint
    )
    return quality.fold_readings(readings)


def stream_patient_state_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming upsert of ``(patient_id, state, released_date, n_rows)`` as patient rows arrive."""
    return _run(spark, data_dir, "patient_info", jobs.patient_state, ["patient_id"], "patient_state", output, checkpoint)


def _rows(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return jobs.source(spark, *landing(spark, data_dir, table), files_per_batch=FILES_PER_BATCH)


def _derived(spark, facts, derive, name, output, checkpoint, reach=0) -> DataFrame:
    output = output or new_folder(spark, f"{name}_out")
    derived.maintain(facts, derive, output, checkpoint or new_folder(spark, f"{name}_checkpoint"), reach)
    return derived.current(spark, output)


def stream_outbreak_alarm(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming ``(province, date, cases, expected, score)``: days with far more cases than shortly before.

    Late rows can raise, change or withdraw an alarm.
    """
    cases = jobs.dated_cases(_rows(spark, data_dir, "patient_info"))
    return _derived(spark, cases, jobs.outbreak_alarms, "outbreak_alarm", output, checkpoint, reach=1)


def stream_case_weather(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Streaming ``(patient_id, province, confirmed_date, avg_temp)``: arriving cases beside arriving weather.

    Either may come first, and a corrected reading changes the cases already matched.
    """
    facts = jobs.cases_and_readings(_rows(spark, data_dir, "patient_info"), _rows(spark, data_dir, "weather"))
    return _derived(spark, facts, jobs.cases_with_weather, "case_weather", output, checkpoint)


# Reference SQL over tables registered under their names.

_CASES_SQL = f"""
SELECT DISTINCT patient_id, {fold_sql('province')} AS province, {date_sql('confirmed_date')} AS date
FROM patient_info WHERE {date_sql('confirmed_date')} IS NOT NULL
"""

STREAM_OUTBREAK_ALARM_SQL = f"""
WITH c AS (SELECT province, date, count(*) AS cases FROM ({_CASES_SQL}) GROUP BY ALL),
b AS (SELECT a.province, a.date, a.cases, coalesce(p.cases, 0) AS n
      FROM (SELECT *, unnest(range(3, 10)) AS back FROM c) a
      LEFT JOIN c p ON p.province IS NOT DISTINCT FROM a.province AND p.date = a.date - CAST(a.back AS INTEGER)),
s AS (SELECT province, date, cases, avg(n) AS expected, (cases - avg(n)) / greatest(stddev_samp(n), 1) AS score
      FROM b GROUP BY province, date, cases)
SELECT * FROM s WHERE round(score, 9) > 3
"""

STREAM_CASE_WEATHER_SQL = f"""
SELECT patient_id, province, c.date AS confirmed_date, avg_temp FROM ({_CASES_SQL}) c JOIN ({PROVINCE_DAYS_SQL}) USING (province, date)
"""
