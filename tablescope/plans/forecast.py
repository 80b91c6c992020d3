"""Forecasting each province's cases a day ahead, and setting the forecasts beside what happened.

A province is expected to have its usual share, that of the last four weeks, of
as many cases as the country had yesterday. This is corrected by what went with
errors of that guess on earlier days: the province's own cases of yesterday and of
the last week, the country's last week, yesterday's temperature and coronavirus
searches. The corrections are learned anew for every day, from all provinces and
all days before it. Learning needs only sums per day, added up over the calendar,
so it costs one pass over the cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import parse_date, parse_number
from ..functions.text import fold
from ..operators.align import dealt
from ..operators.regression import swept
from ..operators.stats import mean
from ..operators.temperature import province_days, readings
from ..sources.tables import read_table

WEEK, MONTH = 7, 28
FEATURES = ("yesterday", "own_week", "country_week", "warmth", "searches")
# Weight of the assumption that no correction is needed, in cases; it decides while little is known.
CAUTION = 50.0


def _cases(patients: DataFrame) -> DataFrame:
    """``(province, date, n)``: patients by first day of confirmation and smallest province."""
    typed = patients.select("patient_id", parse_date("confirmed_date").alias("date"), fold("province").alias("province"))
    firsts = dealt(typed, "patient_id").groupBy("patient_id").agg(F.min("date").alias("date"), F.min("province").alias("province"))
    return firsts.dropna(subset=["date", "province"]).groupBy("province", "date").agg(F.count(F.lit(1)).alias("n"))


def _known_by(day_values: DataFrame) -> DataFrame:
    """Values dated one day later: what is known when that day begins."""
    return day_values.withColumn("date", F.date_add("date", 1))


def _with_features(cases: DataFrame, days: DataFrame, temps: DataFrame, searches: DataFrame) -> DataFrame:
    """Days of ``days`` and those with cases in the four weeks before, with the day's cases and all that was known by then."""
    # A day's cases count for the day itself and for each of the next 28.
    later = cases.select("province", F.posexplode(F.sequence("date", F.date_add("date", MONTH))).alias("age", "date"), "n")
    rows = later.unionByName(days, allowMissingColumns=True).groupBy("province", "date").agg(
        *(F.coalesce(F.sum(F.when(F.col("age").between(a, b), F.col("n"))), F.lit(0)).alias(name)
          for name, a, b in (("actual", 0, 0), ("previous", 1, 1), ("week", 1, WEEK), ("month", 1, MONTH))),
        F.max("asked").alias("asked"),
    )
    rows = rows.join(_known_by(temps), ["province", "date"], "left").join(_known_by(searches), "date", "left")
    country = Window.partitionBy("date")  # one row per province
    share = F.coalesce(F.try_divide("month", F.sum("month").over(country)), F.lit(0.0))
    rows = rows.withColumns({
        "usual": share * F.sum("previous").over(country), "usual_week": share * F.sum("week").over(country) / WEEK
    })

    def effect(measure: Column) -> Column:
        """In proportion to the usual cases; without a value, or with an absurd one, there is none."""
        return F.when(F.abs(measure) <= 100, F.col("usual") * measure).otherwise(0.0)

    return rows.select(
        "province", "date", "asked", "actual", "previous", "usual",
        (F.col("previous") - F.col("usual")).alias("yesterday"),
        (F.col("week") / WEEK - F.col("usual")).alias("own_week"),
        (F.col("usual_week") - F.col("usual")).alias("country_week"),
        effect(F.col("avg_temp") / 10).alias("warmth"),
        effect(F.col("coronavirus") / 10).alias("searches"),
    )


def _corrections(rows: DataFrame) -> DataFrame:
    """``(date, b0, b1, ...)``: for each day, the weight of every feature by the days before it."""
    last = len(FEATURES)
    columns = [*(F.col(name) for name in FEATURES), F.col("actual") - F.col("usual")]
    cells = [(i, j) for i in range(last + 1) for j in range(i, last + 1)]
    # Counts vary the more, the higher they are, so busy days and provinces are weighted down.
    weight = 1 / (F.col("usual") + 1)
    sums = rows.groupBy("date").agg(*(F.sum(weight * columns[i] * columns[j]).alias(f"s{i}_{j}") for i, j in cells))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)  # one row per day of the calendar
    moments = {(i, j): F.coalesce(F.sum(f"s{i}_{j}").over(before), F.lit(0.0)) + (CAUTION if i == j else 0.0) for i, j in cells}
    square = [moments[min(i, j), max(i, j)].alias(f"m{i}_{j}") for i in range(last + 1) for j in range(last + 1)]
    return swept(sums.select("date", *square), last + 1, last).select(
        "date", *(F.col(f"m{i}_{last}").alias(f"b{i}") for i in range(last))
    )


def case_forecast_backtest(spark: SparkSession, data_dir: str, cutoff: str = "2020-01-01") -> DataFrame:
    """``(province, date, actual, previous, forecast)`` for every province with cases and day from ``cutoff`` on.

    ``forecast`` is what was expected from data dated before the day; ``previous``,
    the cases of the day before, is the forecast to beat. A patient is one case,
    on its first day of confirmation. Days run to the last case of any province.
    """
    cases = _cases(read_table(spark, data_dir, "patient_info"))
    temps = province_days(readings(read_table(spark, data_dir, "weather")))
    searches = read_table(spark, data_dir, "search_trend").select(
        parse_date("date").alias("date"), parse_number("coronavirus").alias("value")
    )
    searches = searches.where("date IS NOT NULL").distinct().groupBy("date").agg(mean("value").alias("coronavirus"))

    first, last = F.lit(cutoff).cast("date"), F.max(F.max("date")).over(Window.partitionBy())
    provinces = cases.groupBy("province").agg(last.alias("last")).where(F.col("last") >= first)
    days = provinces.select("province", F.explode(F.sequence(first, F.col("last"))).alias("date"), F.lit(True).alias("asked"))
    rows = _with_features(cases, days, temps, searches)
    expected = F.col("usual") + sum(F.col(f"b{i}") * F.col(name) for i, name in enumerate(FEATURES))
    return rows.where("asked").join(_corrections(rows), "date").select(
        "province", "date", "actual", "previous", F.round(F.greatest(expected, F.lit(0.0)), 6).alias("forecast")
    )
