"""Daily weather readings by station and province: typing, profiles, roll-ups, cleaning.

The weather table is the largest input and grows with the number of
stations. Every job here is one scan followed by partial-then-final
aggregation keyed by day, station, province or month; a province holding a
large share of the rows is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import year_month
from ..functions.parse import parse_date, parse_number
from ..functions.sql import blank_sql, date_sql, mean_sql, number_sql
from ..operators import profile, quality
from ..operators.stats import mean
from ..operators.align import count_by, mean_by
from ..sources.scratch import new_folder
from ..sources.tables import TEMPERATURES, WEATHER_COLUMNS, WEATHER_MEASURES, read_table, type_weather

PROBS = (0.25, 0.5, 0.9)
# Measures averaged by the monthly roll-up.
ROLLUP_MEASURES = ("avg_temp", "min_temp", "max_temp", "precipitation", "max_wind_speed", "avg_relative_humidity")


def raw_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather")


def weather_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows with the date and seven measures retyped; nothing dropped."""
    return type_weather(raw_weather(spark, data_dir)).select(*WEATHER_COLUMNS)


def weather_rows_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(date, n_rows)``: readings per parsed day, with one NULL-date row for unparseable dates."""
    return count_by(raw_weather(spark, data_dir).select(parse_date("date").alias("date")), ["date"], "n_rows")


def daily_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(date, avg_temp, n_values)``: plain mean of every reading of the day."""
    df = raw_weather(spark, data_dir).select(
        parse_date("date").alias("date"), parse_number("avg_temp").alias("avg_temp")
    ).where(F.col("date").isNotNull() & F.col("avg_temp").isNotNull())
    return mean_by(df, ["date"], "avg_temp", "avg_temp", "n_values")


def weather_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_values, mean_avg_temp)`` over every parseable reading."""
    t = parse_number("avg_temp")
    return raw_weather(spark, data_dir).agg(F.count(t).alias("n_values"), mean(t).alias("mean_avg_temp"))


def weather_temp_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(measure, min_value, max_value)`` for the three temperature columns."""
    return profile.extremes(raw_weather(spark, data_dir), TEMPERATURES)


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column summary of the raw table with exact quartiles."""
    return profile.summarize(raw_weather(spark, data_dir), exact=True)


def weather_summary_approx(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per-column summary of the raw table with sketch quartiles, as a quick profile."""
    return profile.summarize(raw_weather(spark, data_dir), exact=False, accuracy=accuracy)


def weather_temp_quantiles_by_province(
    spark: SparkSession, data_dir: str, probs=PROBS, accuracy: int = 1000
) -> DataFrame:
    """``(province, prob, value, n_values)``: approximate temperature quantiles per province.

    Quantile sketches are built per task and merged, so a province holding a
    large share of the readings is never gathered in one place.
    """
    t = parse_number("avg_temp")
    wide = raw_weather(spark, data_dir).groupBy("province").agg(
        F.percentile_approx(t, F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("q"),
        F.count(t).alias("n_values"),
    )
    rows = [F.struct(F.lit(float(p)).alias("prob"), F.col("q")[i].alias("value")) for i, p in enumerate(probs)]
    return wide.select("province", F.inline(F.array(*rows)), "n_values")


def weather_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and month: rows and the mean of each measure."""
    parsed = raw_weather(spark, data_dir).select(
        "province", year_month(parse_date("date")).alias("month"), *(parse_number(m).alias(m) for m in ROLLUP_MEASURES)
    )
    by_month = parsed.where("month IS NOT NULL").groupBy("province", "month")
    return by_month.agg(F.count(F.lit(1)).alias("n_rows"), *(mean(m).alias(m) for m in ROLLUP_MEASURES))


def weather_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, its reporting span and the days missing inside it."""
    return quality.station_coverage(raw_weather(spark, data_dir))


def weather_station_day_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per station and day, resolving repeated rows and re-sent readings."""
    return quality.station_day_dedup(raw_weather(spark, data_dir))


def validate_weather(
    spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str
) -> quality.Validated:
    """Write typed clean weather rows and quarantined raw rows with reasons to new folders."""
    return quality.validate(
        spark, raw_weather(spark, data_dir), quality.weather_checks(), type_weather, clean_path, quarantine_path
    )


def weather_validation(
    spark: SparkSession, data_dir: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Validate weather rows and return the quarantined rows with their reasons.

    Without paths, new folders are taken under the session's shared checkpoint folder.
    """
    clean_path = clean_path or new_folder(spark, "weather_clean")
    quarantine_path = quarantine_path or new_folder(spark, "weather_quarantine")
    return validate_weather(spark, data_dir, clean_path, quarantine_path).quarantined


# Reference SQL over tables registered under their names.

WEATHER_TYPED_SQL = (
    f"SELECT code, province, {date_sql('date')} AS date, "
    + ", ".join(f"{number_sql(m)} AS {m}" for m in WEATHER_MEASURES)
    + " FROM weather"
)

WEATHER_ROWS_PER_DATE_SQL = f"SELECT {date_sql('date')} AS date, count(*) AS n_rows FROM weather GROUP BY 1"

DAILY_MEAN_TEMP_SQL = f"""
SELECT d AS date, {mean_sql('v')} AS avg_temp, count(v) AS n_values
FROM (SELECT {date_sql('date')} AS d, {number_sql('avg_temp')} AS v FROM weather)
WHERE d IS NOT NULL AND v IS NOT NULL GROUP BY d
"""

WEATHER_MEAN_TEMP_SQL = f"SELECT count(t) AS n_values, {mean_sql('t')} AS mean_avg_temp FROM (SELECT {number_sql('avg_temp')} AS t FROM weather)"

WEATHER_TEMP_EXTREMES_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS measure, min({number_sql(m)}) AS min_value, max({number_sql(m)}) AS max_value FROM weather"
    for m in TEMPERATURES
)


def _quartile_sql(column: str, p: float) -> str:
    return f"""(SELECT min(value) FROM (
        SELECT value, sum(k) OVER (ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               sum(k) OVER () AS n
        FROM (SELECT v AS value, count(*) AS k FROM (SELECT {number_sql(column)} AS v FROM weather)
              WHERE v IS NOT NULL GROUP BY v)) WHERE cum >= {p} * n)"""


WEATHER_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, {mean_sql(number_sql(c))} AS mean, "
    f"stddev_samp({number_sql(c)}) AS stddev, min({number_sql(c)}) AS min, "
    f"{_quartile_sql(c, 0.25)} AS q25, {_quartile_sql(c, 0.5)} AS q50, {_quartile_sql(c, 0.75)} AS q75, "
    f"max({number_sql(c)}) AS max, min({c}) AS min_text, max({c}) AS max_text FROM weather"
    for c in WEATHER_COLUMNS
)

WEATHER_MONTHLY_ROLLUP_SQL = f"""
SELECT province, strftime(d, '%Y-%m') AS month, count(*) AS n_rows,
       {", ".join(f"{mean_sql(m)} AS {m}" for m in ROLLUP_MEASURES)}
FROM (SELECT province, {date_sql('date')} AS d, {", ".join(f"{number_sql(m)} AS {m}" for m in ROLLUP_MEASURES)} FROM weather)
WHERE d IS NOT NULL GROUP BY ALL
"""

WEATHER_STATION_COVERAGE_SQL = f"""
SELECT code, min(province) AS province, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT d) AS n_days,
       CAST(date_diff('day', min(d), max(d)) + 1 - count(DISTINCT d) AS BIGINT) AS n_missing_days
FROM (SELECT code, province, {date_sql('date')} AS d FROM weather) WHERE d IS NOT NULL GROUP BY code
"""

WEATHER_STATION_DAY_DEDUP_SQL = f"""
WITH x AS (SELECT code, province, d, t FROM (
             SELECT code, province, {date_sql('date')} AS d, {number_sql('avg_temp')} AS t FROM weather)
           WHERE d IS NOT NULL),
a AS (SELECT code, d, min(province) AS province, count(*) AS n_rows FROM x GROUP BY code, d),
m AS (SELECT code, d, {mean_sql('t')} AS avg_temp, count(t) AS n_readings
      FROM (SELECT DISTINCT code, d, t FROM x) GROUP BY code, d)
SELECT a.code, a.d AS date, a.province, m.avg_temp, a.n_rows, m.n_readings
FROM a JOIN m ON a.code = m.code AND a.d = m.d
"""

WEATHER_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN {number_sql('avg_temp')} IS NULL AND NOT {blank_sql('avg_temp')} THEN 'avg_temp_invalid' END,
      CASE WHEN {blank_sql('avg_temp')} THEN 'avg_temp_missing' END,
      CASE WHEN {date_sql('date')} IS NULL THEN 'date_invalid' END,
      CASE WHEN {number_sql('min_temp')} > {number_sql('max_temp')} THEN 'min_above_max' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM weather)
WHERE len(reasons) > 0
"""
