"""How an outbreak unfolds: case curves, transmission, time in isolation and record history.

Patient rows repeat and are exported again as a case moves on, so each job
first reduces the rows to one per patient (or one per spelling or export) and
works on those. Running totals are taken per province or age band over days,
so the size of a window is bounded by the calendar, not by the number of cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import year_month
from ..functions.parse import parse_date
from ..functions.sql import date_sql, fold_sql
from ..functions.text import fold
from ..sources.tables import read_table

HISTORY_VALUES = ("province", "confirmed_date", "released_date", "deceased_date", "state")


def patient_profile_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(province, age, sex, n_cases, n_raw, n_spellings)``: cases per folded province and sex.

    ``n_raw`` is the count of the group's most frequent spelling, so
    ``n_cases - n_raw`` rows would be split off if spellings were not folded.
    """
    spellings = (
        read_table(spark, data_dir, "patient_info").groupBy("province", "age", "sex").agg(F.count(F.lit(1)).alias("n"))
    )
    return spellings.groupBy(fold("province").alias("province"), "age", fold("sex").alias("sex")).agg(
        F.sum("n").alias("n_cases"), F.max("n").alias("n_raw"), F.count(F.lit(1)).alias("n_spellings")
    )


def province_epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(province, date, new_cases, mean_7d, cumulative_cases)`` for every day from first to last case.

    A patient counts once, on its earliest confirmation day and in its
    smallest folded province; patients never confirmed are left out.
    """
    cases = (
        read_table(spark, data_dir, "patient_info")
        .groupBy("patient_id")
        .agg(F.min(parse_date("confirmed_date")).alias("date"), F.min(fold("province")).alias("province"))
        .where(F.col("date").isNotNull())
    )
    by_day = Window.partitionBy("province").orderBy("date")
    counts = cases.groupBy("province", "date").agg(F.count(F.lit(1)).alias("n"))
    # Each day with cases also yields the days without any up to the next one.
    last_idle = F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.col("date"))
    days = counts.withColumn("until", last_idle).select(
        "province", F.posexplode(F.sequence("date", "until")).alias("idle", "date"), "n"
    )
    new_cases = F.when(F.col("idle") == 0, F.col("n")).otherwise(F.lit(0))
    return days.select("province", "date", new_cases.alias("new_cases")).select(
        "province",
        "date",
        "new_cases",
        (F.sum("new_cases").over(by_day.rowsBetween(-6, 0)) / F.lit(7)).alias("mean_7d"),
        F.sum("new_cases").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative_cases"),
    )


def transmission_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of confirmation: how many others its patients infected, and how many days later.

    ``(month, n_patients, n_sources, n_infected, reproduction, max_infected,
    mean_interval_days)``. The links of a source are summed up before they meet
    the source's own row, so one patient who infected very many is one row there.
    """
    patients = read_table(spark, data_dir, "patient_info")
    dated = (
        patients.groupBy("patient_id")
        .agg(F.min(parse_date("confirmed_date")).alias("date"))
        .where(F.col("date").isNotNull())
    )
    links = patients.select("patient_id", "infected_by").where("infected_by <> patient_id").distinct()
    per_source = (
        links.join(dated, "patient_id", "left")
        .groupBy(F.col("infected_by").alias("patient_id"))
        .agg(
            F.count(F.lit(1)).alias("infected"),
            F.count("date").alias("timed"),
            F.sum(F.unix_date("date").cast("long")).alias("days"),
        )
    )
    interval_days = F.col("days") - F.col("timed") * F.unix_date("date")
    n_infected = F.coalesce(F.sum("infected"), F.lit(0))
    return (
        dated.join(per_source, "patient_id", "left")
        .groupBy(year_month("date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_patients"),
            F.count("infected").alias("n_sources"),
            n_infected.alias("n_infected"),
            (n_infected / F.count(F.lit(1))).alias("reproduction"),
            F.coalesce(F.max("infected"), F.lit(0)).alias("max_infected"),
            F.try_divide(F.sum(interval_days), F.sum("timed")).alias("mean_interval_days"),
        )
    )


def isolation_release_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(age, day, at_risk, n_released, still_isolated)``: Kaplan-Meier curve of isolation per age band.

    A case runs from its first confirmation to its last release. One never
    released is censored at its death, else on the last day seen in the table.
    Cases that never started, that end before they start, or whose state says
    they ended while no date does, are left out.
    """
    patients = read_table(spark, data_dir, "patient_info").select(
        "patient_id",
        "age",
        F.col("state").isin("released", "deceased").alias("ended"),
        *(parse_date(f"{event}_date").alias(event) for event in ("confirmed", "released", "deceased")),
    )
    last_day = patients.agg(F.max(F.greatest("confirmed", "released", "deceased"))).scalar()
    cases = (
        patients.groupBy("patient_id")
        .agg(
            F.min("age").alias("age"),
            F.min("confirmed").alias("start"),
            F.max("released").alias("release"),
            F.max("deceased").alias("death"),
            F.coalesce(F.bool_or("ended"), F.lit(False)).alias("ended"),
        )
        .where("start IS NOT NULL AND (NOT ended OR release IS NOT NULL OR death IS NOT NULL)")
    )
    days = (
        cases.select("age", "release", F.date_diff(F.coalesce("release", "death", last_day), "start").alias("day"))
        .where("day >= 0")
        .groupBy("age", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.count("release").alias("n_released"))
    )
    later = Window.partitionBy("age").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("age").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    staying = F.lit(1.0) - F.col("n_released") / F.col("at_risk")
    return (
        days.withColumn("at_risk", F.sum("n").over(later))
        .where("n_released > 0")
        .select("age", "day", "at_risk", "n_released", F.product(staying).over(earlier).alias("still_isolated"))
    )


def patient_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each patient's record with the time each was valid, from the log of timed exports.

    ``(patient_id, version, province, confirmed_date, released_date,
    deceased_date, state, valid_from, valid_to, is_current, n_exports)``.
    Consecutive exports with the same five values are one version; values that
    return after a change start a new one.
    """
    exports = (
        read_table(spark, data_dir, "patient_exports")
        .select("patient_id", "exported_at", *HISTORY_VALUES)
        .dropDuplicates(["patient_id", "exported_at"])
    )
    in_time = Window.partitionBy("patient_id").orderBy("exported_at")
    values = F.struct(*HISTORY_VALUES)
    changed = (~F.lag(values).over(in_time).eqNullSafe(values)).cast("int")
    versions = (
        exports.withColumn("changed", changed)
        .withColumn("version", F.sum("changed").over(in_time).cast("int"))
        .groupBy("patient_id", "version", *HISTORY_VALUES)
        .agg(F.min("exported_at").alias("valid_from"), F.count(F.lit(1)).alias("n_exports"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("patient_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "patient_id",
        "version",
        *HISTORY_VALUES,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "n_exports",
    )


# Reference SQL over tables registered under their names.

PATIENT_PROFILE_NORMALIZED_SQL = f"""
WITH f AS (SELECT {fold_sql('province')} AS fp, age, {fold_sql('sex')} AS fs, province, sex FROM patient_info),
s AS (SELECT fp, age, fs, province, sex, count(*) AS n FROM f GROUP BY ALL)
SELECT fp AS province, age, fs AS sex, CAST(sum(n) AS BIGINT) AS n_cases, max(n) AS n_raw, count(*) AS n_spellings
FROM s GROUP BY fp, age, fs
"""

_DATED_SQL = f"""
SELECT patient_id, min({date_sql('confirmed_date')}) AS d, min({fold_sql('province')}) AS province
FROM patient_info GROUP BY patient_id HAVING d IS NOT NULL
"""

PROVINCE_EPIDEMIC_CURVE_SQL = f"""
WITH c AS ({_DATED_SQL}),
span AS (SELECT province, unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date FROM c GROUP BY province),
n AS (SELECT s.province, s.date, count(c.patient_id) AS new_cases
      FROM span s LEFT JOIN c ON c.province IS NOT DISTINCT FROM s.province AND c.d = s.date GROUP BY ALL)
SELECT province, date, new_cases,
       CAST(sum(new_cases) OVER (PARTITION BY province ORDER BY date ROWS 6 PRECEDING) AS DOUBLE) / 7 AS mean_7d,
       CAST(sum(new_cases) OVER (PARTITION BY province ORDER BY date) AS BIGINT) AS cumulative_cases
FROM n
"""

TRANSMISSION_BY_MONTH_SQL = f"""
WITH p AS ({_DATED_SQL}),
l AS (SELECT DISTINCT patient_id, infected_by FROM patient_info WHERE infected_by <> patient_id),
t AS (SELECT s.patient_id AS source, s.d AS month_of, l.patient_id AS infected, i.d - s.d AS days
      FROM p s LEFT JOIN l ON l.infected_by = s.patient_id LEFT JOIN p i ON i.patient_id = l.patient_id),
g AS (SELECT source, month_of, count(infected) AS k, sum(days) AS days, count(days) AS timed FROM t GROUP BY ALL)
SELECT strftime(month_of, '%Y-%m') AS month, count(*) AS n_patients, count(*) FILTER (WHERE k > 0) AS n_sources,
       CAST(sum(k) AS BIGINT) AS n_infected, CAST(sum(k) AS DOUBLE) / count(*) AS reproduction, max(k) AS max_infected,
       CASE WHEN sum(timed) > 0 THEN CAST(sum(days) AS DOUBLE) / sum(timed) END AS mean_interval_days
FROM g GROUP BY month
"""

ISOLATION_RELEASE_CURVE_SQL = f"""
WITH r AS (SELECT patient_id, age, state, {date_sql('confirmed_date')} AS c, {date_sql('released_date')} AS r,
                  {date_sql('deceased_date')} AS d FROM patient_info),
p AS (SELECT patient_id, min(age) AS age, min(c) AS c, max(r) AS r, max(d) AS d,
             count(*) FILTER (WHERE state IN ('released', 'deceased')) AS ended FROM r GROUP BY patient_id),
t AS (SELECT age, r IS NOT NULL AS out, coalesce(r, d, (SELECT greatest(max(c), max(r), max(d)) FROM r)) - c AS day
      FROM p WHERE c IS NOT NULL AND (ended = 0 OR r IS NOT NULL OR d IS NOT NULL)),
k AS (SELECT a.age, a.day, a.n_released,
             (SELECT count(*) FROM t WHERE t.age IS NOT DISTINCT FROM a.age AND t.day >= a.day) AS at_risk
      FROM (SELECT age, day, count(*) AS n_released FROM t WHERE out AND day >= 0 GROUP BY ALL) a)
SELECT age, CAST(day AS INTEGER) AS day, at_risk, n_released,
       product(1 - n_released / at_risk) OVER (PARTITION BY age ORDER BY day) AS still_isolated
FROM k
"""

_HISTORY_SQL = ", ".join(HISTORY_VALUES)

PATIENT_STATE_HISTORY_SQL = f"""
WITH e AS (SELECT DISTINCT patient_id, exported_at, {_HISTORY_SQL} FROM patient_exports),
o AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY exported_at)
              - row_number() OVER (PARTITION BY patient_id, {_HISTORY_SQL} ORDER BY exported_at) AS island FROM e),
v AS (SELECT patient_id, {_HISTORY_SQL}, min(exported_at) AS valid_from, count(*) AS n_exports
      FROM o GROUP BY patient_id, {_HISTORY_SQL}, island)
SELECT patient_id, CAST(row_number() OVER w AS INTEGER) AS version, {_HISTORY_SQL}, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current, n_exports
FROM v WINDOW w AS (PARTITION BY patient_id ORDER BY valid_from)
"""
