"""Weather stations against their own past and against each other.

A station's series is bounded by the calendar, so work per station is bounded
too, and the number of stations only adds tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import year_month
from ..functions.parse import parse_date, parse_number
from ..functions.sql import date_sql, mean_sql, number_sql
from ..operators.segments import level_stretches
from ..operators.stats import mean
from ..operators.temperature import STATION_DAYS_SQL, station_days
from ..sources.tables import read_table

NEAR_DAYS = 7
# Makes the median absolute difference of normally distributed values their standard deviation.
MEDIAN_TO_DEVIATION = 1.4826
STRETCHES = "code string, start_date date, end_date date, n_days bigint, level double, shift double"


def weather_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a station read evenly warmer or colder than all stations together.

    ``(code, start_date, end_date, n_days, level, shift)``: ``level`` is the mean
    deviation from the day's mean over all stations, ``shift`` its change from the
    stretch before. A move or a new sensor shows as a shift, the weather does not.
    """
    temps = station_days(read_table(spark, data_dir, "weather"))
    by_day = temps.groupBy("date").agg(mean("avg_temp").alias("all_stations"))
    deviations = temps.join(by_day, "date").select("code", "date", (F.col("avg_temp") - F.col("all_stations")).alias("deviation"))

    def stretches(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        values, dates = series["deviation"].to_numpy(), series["date"].to_numpy()
        starts = np.array(level_stretches(values))
        ends = np.append(starts[1:], len(values))
        levels = np.add.reduceat(values, starts) / (ends - starts)
        return pd.DataFrame(
            {
                "code": series["code"].iloc[0],
                "start_date": dates[starts],
                "end_date": dates[ends - 1],
                "n_days": ends - starts,
                "level": levels,
                "shift": np.append(np.nan, np.diff(levels)),
            }
        )

    found = deviations.groupBy("code").applyInPandas(stretches, STRETCHES)
    return found.withColumn("shift", F.nanvl("shift", F.lit(None)))


def _median(values: Column) -> Column:
    """Median of a sorted array, the mean of the middle two for an even number."""
    size = F.size(values)
    return (F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))) / 2


def weather_unseasonal_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(code, date, avg_temp, normal, spread)``: days far from a station's normal for the time of year.

    ``normal`` is the median over the days up to a week before or after in all
    years, across the turn of the year too. Values are first gathered by calendar
    day, so a station's row is copied to its neighbours once a day, not once a reading.
    """
    # 29 February counts as 28 February.
    leap_day = (F.month("date") == 2) & (F.day("date") == 29)
    season = F.dayofyear(F.make_date(F.lit(2001), F.month("date"), F.when(leap_day, 28).otherwise(F.day("date"))))
    temps = station_days(read_table(spark, data_dir, "weather")).withColumn("season", season)
    near = F.explode(F.transform(F.sequence(F.lit(-NEAR_DAYS), F.lit(NEAR_DAYS)), lambda d: F.pmod(F.col("season") - 1 + d, F.lit(365)) + 1))
    gathered = temps.groupBy("code", "season").agg(F.collect_list("avg_temp").alias("temps")).select("code", near.alias("season"), "temps")
    normals = (
        gathered.groupBy("code", "season")
        .agg(F.sort_array(F.flatten(F.collect_list("temps"))).alias("temps"))
        .withColumn("normal", _median(F.col("temps")))
        .withColumn("apart", F.sort_array(F.transform("temps", lambda t: F.abs(t - F.col("normal")))))
        .select("code", "season", "normal", (MEDIAN_TO_DEVIATION * _median(F.col("apart"))).alias("spread"))
    )
    far = F.abs(F.col("avg_temp") - F.col("normal")) > 3 * F.col("spread") + 1e-9
    return temps.join(normals, ["code", "season"]).where(far).select("code", "date", "avg_temp", "normal", "spread")


def weather_mean_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(level, province, month, n_values, avg_temp)``: mean temperature by province and month, by each, and in all.

    ``level`` is ``province_month``, ``province``, ``month`` or ``total`` and tells a
    NULL province from a total. All levels come from one pass over the table.
    """
    rows = read_table(spark, data_dir, "weather").select(
        "province", year_month(parse_date("date")).alias("month"), parse_number("avg_temp").alias("t")
    )
    levels = ("province_month", "province", "month", "total")
    level = F.get(F.array(*map(F.lit, levels)), F.grouping_id().cast("int"))
    return (
        rows.where("month IS NOT NULL AND t IS NOT NULL")
        .cube("province", "month")
        .agg(level.alias("level"), F.count("t").alias("n_values"), mean("t").alias("avg_temp"))
        .select("level", "province", "month", "n_values", "avg_temp")
    )


# Reference SQL over tables registered under their names.

WEATHER_UNSEASONAL_DAYS_SQL = f"""
WITH t AS (SELECT *, dayofyear(make_date(2001, month(date), CASE WHEN month(date) = 2 THEN least(day(date), 28) ELSE day(date) END)) AS s
           FROM ({STATION_DAYS_SQL})),
p AS (SELECT a.code, a.s, b.avg_temp AS x FROM (SELECT DISTINCT code, s FROM t) a
      JOIN t b ON a.code = b.code AND least(abs(a.s - b.s), 365 - abs(a.s - b.s)) <= {NEAR_DAYS}),
m AS (SELECT code, s, median(x) AS normal FROM p GROUP BY ALL),
n AS (SELECT code, s, normal, {MEDIAN_TO_DEVIATION} * median(abs(x - normal)) AS spread FROM p JOIN m USING (code, s) GROUP BY ALL)
SELECT code, date, avg_temp, normal, spread FROM t JOIN n USING (code, s) WHERE abs(avg_temp - normal) > 3 * spread + 1e-9
"""

WEATHER_MEAN_LEVELS_SQL = f"""
WITH r AS (SELECT province, strftime({date_sql('date')}, '%Y-%m') AS month, {number_sql('avg_temp')} AS t FROM weather),
k AS (SELECT * FROM r WHERE month IS NOT NULL AND t IS NOT NULL)
SELECT 'province_month' AS level, province, month, count(*) AS n_values, {mean_sql('t')} AS avg_temp FROM k GROUP BY province, month
UNION ALL SELECT 'province', province, NULL, count(*), {mean_sql('t')} FROM k GROUP BY province
UNION ALL SELECT 'month', NULL, month, count(*), {mean_sql('t')} FROM k GROUP BY month
UNION ALL SELECT 'total', NULL, NULL, count(*), {mean_sql('t')} FROM k HAVING count(*) > 0
"""
