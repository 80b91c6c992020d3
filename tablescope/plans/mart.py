"""A clean daily table of cases, weather and searches, built from the raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date, parse_number
from ..functions.sql import date_sql, fold_sql, mean_sql, number_sql
from ..functions.text import fold
from ..operators.stats import mean
from ..operators.temperature import PROVINCE_DAYS_SQL, province_days, readings
from ..sources.scratch import new_folder
from ..sources.tables import MAIN_DATE, RECORD_TABLES, read_table


def province_day_mart(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``(province, date, new_cases, avg_temp, coronavirus)`` per province and day with a case or a temperature.

    Each patient is one case, on its first day of confirmation and in its
    smallest province. ``output``, a new folder, gets the table as ``daily`` and,
    under ``undated/<table>``, the raw rows whose date is missing or no date,
    unchanged but for a column ``source_table``.
    """
    output = output or new_folder(spark, "province_day_mart")
    tables = {name: read_table(spark, data_dir, name) for name in RECORD_TABLES}
    for name, rows in tables.items():
        undated = rows.where(parse_date(MAIN_DATE[name]).isNull()).withColumn("source_table", F.lit(name))
        undated.write.parquet(f"{output}/undated/{name}")

    patients = tables["patient_info"].groupBy("patient_id").agg(
        F.min(parse_date("confirmed_date")).alias("date"), F.min(fold("province")).alias("province")
    )
    cases = patients.where("date IS NOT NULL").groupBy("province", "date").agg(F.count(F.lit(1)).alias("new_cases"))
    temps = province_days(readings(tables["weather"]))
    # Added up rather than joined, so that cases and weather without a province meet too.
    days = cases.unionByName(temps, allowMissingColumns=True).groupBy("province", "date").agg(
        F.coalesce(F.max("new_cases"), F.lit(0)).alias("new_cases"), F.max("avg_temp").alias("avg_temp")
    )
    searches = tables["search_trend"].select(parse_date("date").alias("date"), parse_number("coronavirus").alias("value"))
    searches = searches.distinct().groupBy("date").agg(mean("value").alias("coronavirus"))
    days.join(searches, "date", "left").select("province", "date", "new_cases", "avg_temp", "coronavirus").write.parquet(f"{output}/daily")
    return spark.read.parquet(f"{output}/daily")


PROVINCE_DAY_MART_SQL = f"""
WITH p AS (SELECT min({date_sql('confirmed_date')}) AS date, min({fold_sql('province')}) AS province FROM patient_info GROUP BY patient_id),
c AS (SELECT province, date, count(*) AS n FROM p WHERE date IS NOT NULL GROUP BY ALL), w AS ({PROVINCE_DAYS_SQL}),
s AS (SELECT date, {mean_sql('v')} AS coronavirus
      FROM (SELECT DISTINCT {date_sql('date')} AS date, {number_sql('coronavirus')} AS v FROM search_trend) GROUP BY date)
SELECT coalesce(c.province, w.province) AS province, coalesce(c.date, w.date) AS date, coalesce(n, 0) AS new_cases, avg_temp, coronavirus
FROM c FULL JOIN w ON c.date = w.date AND c.province IS NOT DISTINCT FROM w.province LEFT JOIN s ON s.date = coalesce(c.date, w.date)
"""
