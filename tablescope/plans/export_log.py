"""What the log of timed patient exports tells: weather known at the time, daily census, patients per span of months.

The log holds a patient's record as it stood at each export. Exports are first
reduced to what a job needs per patient, province or month; provinces and days
are few, so tables of them stay small however long the log gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import year_month
from ..functions.sql import fold_sql
from ..functions.text import fold
from ..operators.temperature import PROVINCE_DAYS_SQL, province_days, readings
from ..sources.scratch import new_folder
from ..sources.tables import read_table

STATES = ("isolated", "released", "deceased")
# 2 ** 15 registers: a standard error of 0.6 % at 32 KB for each month.
SKETCH_SIZE = 15


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with folded provinces, copies of an export left out."""
    log = read_table(spark, data_dir, "patient_exports").withColumn("province", fold("province"))
    return log.dropDuplicates(["patient_id", "exported_at"])


def export_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(patient_id, exported_at, province, weather_date, avg_temp, age_days)``: latest earlier weather of the province.

    Days of exports and of weather are merged in time once per province, and each
    day with exports takes the last temperature before it. Exports then join on
    province and day. Without an earlier temperature the last three columns are NULL.
    """
    exports = _exports(spark, data_dir).select("patient_id", "exported_at", "province", F.to_date("exported_at").alias("day"))
    temps = province_days(readings(read_table(spark, data_dir, "weather")))
    asked = exports.select("province", "day").where("province IS NOT NULL").distinct()
    known = temps.select("province", F.col("date").alias("day"), F.struct("date", "avg_temp").alias("weather"))
    merged = asked.withColumn("weather", F.lit(None).cast(known.schema["weather"].dataType)).union(known)
    earlier = Window.partitionBy("province").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    latest = merged.select("province", "day", F.last("weather", ignorenulls=True).over(earlier).alias("latest"))
    latest = latest.where("latest IS NOT NULL").dropDuplicates(["province", "day"])
    return exports.join(latest, ["province", "day"], "left").select(
        "patient_id",
        "exported_at",
        "province",
        F.col("latest.date").alias("weather_date"),
        F.col("latest.avg_temp").alias("avg_temp"),
        F.date_diff("day", "latest.date").alias("age_days"),
    )


def patient_census_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(province, date, n_patients, isolated, released, deceased)`` at the end of each day of the log.

    A patient's last export of a day adds it where the record now places it and
    takes it away from where the record before did. The running sum of these
    changes is the census, so no day looks at all patients again.
    """
    exports = _exports(spark, data_dir).withColumn("date", F.to_date("exported_at"))
    by_time = Window.partitionBy("patient_id").orderBy("date")
    records = exports.groupBy("patient_id", "date").agg(F.max_by(F.struct("province", "state"), "exported_at").alias("now"))
    moved = records.select("date", "now", F.lag("now").over(by_time).alias("before"))
    changes = moved.select(
        "date",
        F.explode(F.array(F.struct(F.lit(1).alias("n"), F.col("now").alias("record")), F.struct(F.lit(-1).alias("n"), F.col("before").alias("record")))).alias("change"),
    ).where("change.record IS NOT NULL")

    def change_of(state: str | None) -> Column:
        return F.sum("change.n" if state is None else F.when(F.col("change.record.state") == state, F.col("change.n")).otherwise(0))

    names = ("n_patients", *STATES)
    daily = changes.groupBy(F.col("change.record.province").alias("at"), F.col("date").alias("day")).agg(
        *(change_of(state).alias(name) for name, state in zip(names, (None, *STATES)))
    )
    first, last = (exports.agg(end("date")).scalar() for end in (F.min, F.max))
    days = exports.select("province").distinct().withColumn("date", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy("province").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    joined = days.join(daily, F.col("province").eqNullSafe(F.col("at")) & (F.col("date") == F.col("day")), "left")
    return joined.select("province", "date", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in names))


def add_month_sketches(exports: DataFrame, folder: str) -> None:
    """Add a sketch of the patients of each month in ``exports`` to the table in ``folder``.

    A sketch has the same size however many patients it covers. Later exports are
    added alone, those of a known month too: its sketches are merged when read.
    """
    months = exports.groupBy(year_month("exported_at").alias("month"))
    months.agg(F.hll_sketch_agg("patient_id", F.lit(SKETCH_SIZE)).alias("patients")).write.mode("append").parquet(folder)


def patients_in_spans(sketches: DataFrame) -> DataFrame:
    """``(first_month, last_month, n_patients)`` of every span of months, from stored sketches alone."""
    months = sketches.groupBy("month").agg(F.hll_union_agg("patients").alias("patients"))
    spans = months.select(F.col("month").alias("first_month")).join(months, F.col("first_month") <= F.col("month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("patients").over(so_far))
    return spans.select("first_month", F.col("month").alias("last_month"), merged.alias("n_patients"))


def patients_by_month_span(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Distinct patients exported in every span of months, within 5 %.

    ``summaries`` is the folder of the monthly sketches, a new one by default.
    """
    summaries = summaries or new_folder(spark, "month_sketches")
    add_month_sketches(read_table(spark, data_dir, "patient_exports"), summaries)
    return patients_in_spans(spark.read.parquet(summaries))


# Reference SQL over tables registered under their names.

_EXPORTS_SQL = f"""
SELECT DISTINCT ON (patient_id, exported_at) patient_id, exported_at, {fold_sql('province')} AS province, state,
       exported_at::DATE AS day FROM patient_exports
"""

EXPORT_LATEST_WEATHER_SQL = f"""
WITH e AS ({_EXPORTS_SQL}), w AS ({PROVINCE_DAYS_SQL})
SELECT patient_id, exported_at, e.province, w.date AS weather_date, avg_temp, CAST(e.day - w.date AS INTEGER) AS age_days
FROM e ASOF LEFT JOIN w ON e.province = w.province AND e.day > w.date
"""

PATIENT_CENSUS_BY_DAY_SQL = f"""
WITH e AS ({_EXPORTS_SQL}),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM e),
r AS (SELECT date, patient_id, arg_max(struct_pack(p := province, s := state), exported_at) AS now
      FROM d JOIN e ON e.day <= d.date GROUP BY ALL)
SELECT province, d.date, count(patient_id) AS n_patients, count(*) FILTER (WHERE now.s = 'isolated') AS isolated,
       count(*) FILTER (WHERE now.s = 'released') AS released, count(*) FILTER (WHERE now.s = 'deceased') AS deceased
FROM (SELECT DISTINCT province FROM e) p CROSS JOIN d LEFT JOIN r ON r.date = d.date AND now.p IS NOT DISTINCT FROM province
GROUP BY province, d.date
"""
