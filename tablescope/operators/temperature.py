"""Temperatures by station and day, and by province and day, from raw weather readings.

A reading sent twice counts once, and corrected readings of one day are
averaged, so no station weighs more for having sent more rows.

Nearly all readings differ, so aggregating them before a shuffle would only fill
memory. They are dealt by station and day first, and all steps up to a station's
mean follow in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_date, parse_number
from ..functions.sql import date_sql, fold_sql, mean_sql, number_sql
from ..functions.text import fold
from .align import dealt
from .stats import mean


def typed_readings(weather: DataFrame) -> DataFrame:
    """``(code, province, date, t)`` of rows with a day and a temperature; provinces are folded."""
    typed = weather.select(
        "code", fold("province").alias("province"), parse_date("date").alias("date"), parse_number("avg_temp").alias("t")
    )
    return typed.where("date IS NOT NULL AND t IS NOT NULL")


def readings(weather: DataFrame) -> DataFrame:
    """The distinct ``typed_readings``."""
    return dealt(typed_readings(weather), "code", "date").distinct()


def station_days(weather: DataFrame) -> DataFrame:
    """``(code, date, avg_temp)``: mean of a station's distinct temperatures of a day."""
    temps = dealt(typed_readings(weather).select("code", "date", "t"), "code", "date").distinct()
    return temps.groupBy("code", "date").agg(mean("t").alias("avg_temp"))


def province_days(distinct_readings: DataFrame) -> DataFrame:
    """``(province, date, avg_temp)`` of ``readings``: mean over the stations of a province."""
    stations = distinct_readings.groupBy("province", "date", "code").agg(mean("t").alias("t"))
    return stations.groupBy("province", "date").agg(mean("t").alias("avg_temp"))


_READINGS_SQL = f"""
SELECT DISTINCT code, {fold_sql('province')} AS province, {date_sql('date')} AS date, {number_sql('avg_temp')} AS t
FROM weather WHERE {date_sql('date')} IS NOT NULL AND {number_sql('avg_temp')} IS NOT NULL
"""

STATION_DAYS_SQL = f"""
SELECT code, date, {mean_sql('t')} AS avg_temp FROM (SELECT DISTINCT code, date, t FROM ({_READINGS_SQL})) GROUP BY ALL
"""

PROVINCE_DAYS_SQL = f"""
SELECT province, date, {mean_sql('t')} AS avg_temp
FROM (SELECT province, date, code, {mean_sql('t')} AS t FROM ({_READINGS_SQL}) GROUP BY province, date, code)
GROUP BY province, date
"""
