"""Questions that align two record tables in time: do cases or searches track temperature?

Each side is rolled up to the shared grain (a day, or a province and month)
before the join, so the join sees at most one row per key and side. The
correlation is then one aggregate over the joined panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import year_month
from ..functions.parse import parse_date, parse_number
from ..functions.sql import corr_sql, date_sql, mean_sql, number_sql
from ..operators.align import align, count_by, mean_by, panel_corr, panel_corr_by
from ..operators.regression import least_squares
from ..operators.stats import mean
from ..sources.files import read_csv, text_schema
from ..sources.tables import PATIENT_COLUMNS, WEATHER_COLUMNS, read_table

CUTOFF = "2020-01-01"
CLIMATE = ("avg_temp", "precipitation", "max_wind_speed", "avg_relative_humidity")


def _searches_from(spark: SparkSession, data_dir: str, cutoff: str) -> DataFrame:
    """Search rows dated on or after ``cutoff`` with a coronavirus value: ``(date, search)``."""
    df = read_table(spark, data_dir, "search_trend")
    return (
        df.select(parse_date("date").alias("date"), parse_number("coronavirus").alias("search"))
        .where((F.col("date") >= F.lit(cutoff).cast("date")) & F.col("search").isNotNull())
    )


def _daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient rows per parsed confirmation day, repeats included: ``(date, num_patients)``."""
    df = read_table(spark, data_dir, "patient_info")
    dated = df.select(parse_date("confirmed_date").alias("date")).where(F.col("date").isNotNull())
    return count_by(dated, ["date"], "num_patients")


def daily_temp_search_panel(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """``(date, search, avg_temp)`` from ``cutoff``: coronavirus interest and that day's mean temperature."""
    weather = read_table(spark, data_dir, "weather")
    temps = (
        weather.select(parse_date("date").alias("date"), parse_number("avg_temp").alias("avg_temp"))
        .where((F.col("date") >= F.lit(cutoff).cast("date")) & F.col("avg_temp").isNotNull())
    )
    daily = mean_by(temps, ["date"], "avg_temp", "avg_temp")
    return align(_searches_from(spark, data_dir, cutoff), daily, ["date"]).select("date", "search", "avg_temp")


def daily_temp_search_corr(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """``(n, corr)`` of coronavirus interest and daily mean temperature from ``cutoff``."""
    return panel_corr(daily_temp_search_panel(spark, data_dir, cutoff), "search", "avg_temp")


def daily_cases_search_panel(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """``(date, num_patients, search)``: daily confirmed cases beside coronavirus interest from ``cutoff``.

    Days without cases are absent, not zero; the case counts have no cutoff
    of their own, the join to the searches imposes it.
    """
    return align(_daily_cases(spark, data_dir), _searches_from(spark, data_dir, cutoff), ["date"]).select(
        "date", "num_patients", "search"
    )


def daily_cases_search_corr(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """``(n, corr)`` of daily confirmed cases and coronavirus interest from ``cutoff``."""
    return panel_corr(daily_cases_search_panel(spark, data_dir, cutoff), "num_patients", "search")


def _monthly_cases(patients: DataFrame) -> DataFrame:
    """Patient rows per province and month of confirmation: ``(province, month, num_patients)``."""
    return count_by(
        patients.select("province", parse_date("confirmed_date").alias("d"))
        .where(F.col("d").isNotNull())
        .select("province", year_month("d").alias("month")),
        ["province", "month"],
        "num_patients",
    )


def _monthly_weather(weather: DataFrame, measures) -> DataFrame:
    """Mean of each measure per province and month: ``(province, month, *measures)``."""
    return (
        weather.select("province", parse_date("date").alias("d"), *(parse_number(m).alias(m) for m in measures))
        .where(F.col("d").isNotNull())
        .groupBy("province", year_month("d").alias("month"))
        .agg(*(mean(m).alias(m) for m in measures))
    )


def province_months(patients: DataFrame, weather: DataFrame, measures=("avg_temp",)) -> DataFrame:
    """``(province, month, num_patients, *measures)`` for province-months in both raw tables."""
    keys = ["province", "month"]
    return align(_monthly_cases(patients), _monthly_weather(weather, measures), keys).select(*keys, "num_patients", *measures)


def monthly_province_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(province, month, num_patients, avg_temp)`` for province-months in both tables.

    Cases count patient rows with a parsed confirmation date; temperatures
    average the parsed values of every weather row with a parsed date.
    Provinces match exactly as stored; NULL matches nothing.
    """
    return province_months(read_table(spark, data_dir, "patient_info"), read_table(spark, data_dir, "weather"))


def monthly_province_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n, corr)``: pooled correlation of monthly cases and mean temperature over the panel."""
    return panel_corr(monthly_province_panel(spark, data_dir), "num_patients", "avg_temp")


def monthly_province_corr_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(province, n_months, corr)``: the monthly correlation computed per province."""
    return panel_corr_by(monthly_province_panel(spark, data_dir), ["province"], "num_patients", "avg_temp", "n_months")


def monthly_province_corr_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """``monthly_province_corr`` over headered CSV exports.

    ``csv_dir`` holds one folder of CSV files per table, ``patient_info`` and
    ``weather``, written with the lossless options of ``sources.write_csv``.
    """
    patients = read_csv(spark, f"{csv_dir}/patient_info", text_schema(PATIENT_COLUMNS), lossless=True)
    weather = read_csv(spark, f"{csv_dir}/weather", text_schema(WEATHER_COLUMNS), lossless=True)
    return panel_corr(province_months(patients, weather), "num_patients", "avg_temp")


def monthly_cases_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which weather measures go with monthly case counts once the others are held constant.

    ``(term, coefficient, std_error, r_squared, n_obs)`` of a least-squares fit
    over the province-months that have cases and a mean of all four measures.
    """
    patients, weather = (read_table(spark, data_dir, name) for name in ("patient_info", "weather"))
    return least_squares(province_months(patients, weather, CLIMATE), "num_patients", CLIMATE)


def unmatched_case_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(date, missing_in, n_patients)``: case days without weather or search rows.

    One pass per table reduces it to its distinct days; the case days are
    then left-joined to both day sets at once.
    """
    cases = _daily_cases(spark, data_dir).withColumnRenamed("num_patients", "n_patients")
    weather_days = (
        read_table(spark, data_dir, "weather").select(parse_date("date").alias("date")).distinct()
        .withColumn("in_weather", F.lit(True))
    )
    search_days = (
        read_table(spark, data_dir, "search_trend").select(parse_date("date").alias("date")).distinct()
        .withColumn("in_search", F.lit(True))
    )
    joined = cases.join(weather_days, "date", "left").join(search_days, "date", "left")
    missing = F.array(
        F.when(F.col("in_weather").isNull(), F.lit("weather")),
        F.when(F.col("in_search").isNull(), F.lit("search_trend")),
    )
    return (
        joined.select("date", F.explode(missing).alias("missing_in"), "n_patients")
        .where(F.col("missing_in").isNotNull())
    )


# Reference SQL over tables registered under their names.

_SEARCHES_SQL = f"""
SELECT d AS date, v AS search FROM (
  SELECT {date_sql('date')} AS d, {number_sql('coronavirus')} AS v FROM search_trend)
WHERE d >= DATE '2020-01-01' AND v IS NOT NULL
"""

_DAILY_CASES_SQL = f"""
SELECT d AS date, count(*) AS num_patients
FROM (SELECT {date_sql('confirmed_date')} AS d FROM patient_info) WHERE d IS NOT NULL GROUP BY d
"""

DAILY_TEMP_SEARCH_PANEL_SQL = f"""
WITH s AS ({_SEARCHES_SQL}),
t AS (SELECT d AS date, {mean_sql('v')} AS avg_temp FROM (
        SELECT {date_sql('date')} AS d, {number_sql('avg_temp')} AS v FROM weather)
      WHERE d >= DATE '2020-01-01' AND v IS NOT NULL GROUP BY d)
SELECT s.date, s.search, t.avg_temp FROM s JOIN t ON s.date = t.date
"""

DAILY_TEMP_SEARCH_CORR_SQL = (
    f"SELECT count(*) AS n, {corr_sql('search', 'avg_temp')} AS corr FROM ({DAILY_TEMP_SEARCH_PANEL_SQL})"
)

DAILY_CASES_SEARCH_PANEL_SQL = f"""
WITH c AS ({_DAILY_CASES_SQL}), s AS ({_SEARCHES_SQL})
SELECT c.date, c.num_patients, s.search FROM c JOIN s ON c.date = s.date
"""

DAILY_CASES_SEARCH_CORR_SQL = (
    f"SELECT count(*) AS n, {corr_sql('num_patients', 'search')} AS corr FROM ({DAILY_CASES_SEARCH_PANEL_SQL})"
)

MONTHLY_PROVINCE_PANEL_SQL = f"""
WITH c AS (SELECT province, strftime(d, '%Y-%m') AS month, count(*) AS num_patients
           FROM (SELECT province, {date_sql('confirmed_date')} AS d FROM patient_info)
           WHERE d IS NOT NULL GROUP BY ALL),
t AS (SELECT province, strftime(d, '%Y-%m') AS month, {mean_sql('v')} AS avg_temp
      FROM (SELECT province, {date_sql('date')} AS d, {number_sql('avg_temp')} AS v FROM weather)
      WHERE d IS NOT NULL GROUP BY ALL)
SELECT c.province, c.month, c.num_patients, t.avg_temp
FROM c JOIN t ON c.province = t.province AND c.month = t.month
"""

MONTHLY_PROVINCE_CORR_SQL = (
    f"SELECT count(*) AS n, {corr_sql('num_patients', 'avg_temp')} AS corr FROM ({MONTHLY_PROVINCE_PANEL_SQL})"
)

MONTHLY_PROVINCE_CORR_BY_PROVINCE_SQL = (
    f"SELECT province, count(*) AS n_months, {corr_sql('num_patients', 'avg_temp')} AS corr "
    f"FROM ({MONTHLY_PROVINCE_PANEL_SQL}) GROUP BY province"
)

UNMATCHED_CASE_DATES_SQL = f"""
WITH c AS ({_DAILY_CASES_SQL}),
w AS (SELECT DISTINCT {date_sql('date')} AS date FROM weather),
s AS (SELECT DISTINCT {date_sql('date')} AS date FROM search_trend)
SELECT date, 'weather' AS missing_in, num_patients AS n_patients FROM c
WHERE date NOT IN (SELECT date FROM w WHERE date IS NOT NULL)
UNION ALL
SELECT date, 'search_trend', num_patients FROM c
WHERE date NOT IN (SELECT date FROM s WHERE date IS NOT NULL)
"""
