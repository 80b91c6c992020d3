"""Patient case records: typing, exports, validation, current state and infection chains.

Patient rows arrive as text with repeated rows and later re-exports of the
same patient. These jobs retype them, export and re-read them, split good
rows from bad ones, collapse each patient to one current state, count cases
per province and day, and trace who infected whom back to a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date
from ..functions.sql import blank_sql, date_sql
from ..operators import graph, quality
from ..operators.align import count_by
from ..sources.files import format_round_trip, read_csv, text_schema, write_csv
from ..sources.scratch import new_folder
from ..sources.tables import PATIENT_COLUMNS, PATIENT_DATES, read_table, type_patients


def raw_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_info")


def patient_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient rows with the four date columns as dates; the rest unchanged; nothing dropped."""
    return type_patients(raw_patients(spark, data_dir)).select(*PATIENT_COLUMNS)


def province_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(province, date, num_patients)``: rows per province text and parsed confirmation day."""
    df = raw_patients(spark, data_dir).select("province", parse_date("confirmed_date").alias("date"))
    return count_by(df.where(F.col("date").isNotNull()), ["province", "date"], "num_patients")


def patient_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(patient_id, state, released_date, n_rows, n_versions)``: one current state per patient."""
    return quality.current_state(raw_patients(spark, data_dir), with_versions=True)


def province_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: patients by current state and the share deceased among closed cases.

    ``(province, n_patients, n_isolated, n_released, n_deceased, deceased_share)``.
    Each patient counts once, with its collapsed current state and its
    smallest province text (NULL only when every row lacks one);
    ``deceased_share`` is deceased over released plus deceased, NULL when
    neither occurs.
    """
    per_patient = quality.current_state(
        raw_patients(spark, data_dir), with_versions=False, extra=[F.min("province").alias("province")]
    )

    def n(name):
        return F.count_if(F.col("state") == F.lit(name)).alias(f"n_{name}")

    closed = F.col("n_released") + F.col("n_deceased")
    return (
        per_patient.groupBy("province")
        .agg(F.count(F.lit(1)).alias("n_patients"), n("isolated"), n("released"), n("deceased"))
        .withColumn("deceased_share", F.try_divide(F.col("n_deceased").cast("double"), closed))
    )


def infection_chain_depth(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(patient_id, depth, root)``: fewest infection links back to a source patient.

    Each search level is written under ``work_dir``, by default a new folder
    under the session's shared checkpoint folder.
    """
    work_dir = work_dir or new_folder(spark, "infection_chains")
    return graph.chain_depth(raw_patients(spark, data_dir).select("patient_id", "infected_by"), work_dir)


def infection_descendants(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per patient, ``(n_direct, n_total, generations)``: whom it infected, whom its chains reached, and how far they go.

    A patient's source is the smallest one named. Steps of the search are written under ``work_dir``.
    """
    patients = read_table(spark, data_dir, "patient_info").select("patient_id", "infected_by")
    return graph.descendants(patients, work_dir or new_folder(spark, "infection_descendants"))


def validate_patients(
    spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str
) -> quality.Validated:
    """Write typed clean patient rows and quarantined raw rows with reasons to new folders."""
    return quality.validate(
        spark, raw_patients(spark, data_dir), quality.patient_checks(), type_patients, clean_path, quarantine_path
    )


def patient_validation(
    spark: SparkSession, data_dir: str, clean_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Validate patient rows and return the quarantined rows with their reasons.

    Without paths, new folders are taken under the session's shared checkpoint folder.
    """
    clean_path = clean_path or new_folder(spark, "patient_clean")
    quarantine_path = quarantine_path or new_folder(spark, "patient_quarantine")
    return validate_patients(spark, data_dir, clean_path, quarantine_path).quarantined


def patient_retype_round_trip(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None, parquet_dir: str | None = None
) -> DataFrame:
    """Retype the dates, export as one headered CSV file and as Parquet, re-read both.

    ``(format, column_name, dtype_written, dtype_read, n_non_null)``: CSV read
    back without a schema gives text for every column, Parquet keeps the
    written types. Both folders must not exist.
    """
    csv_dir = csv_dir or new_folder(spark, "patients_csv")
    parquet_dir = parquet_dir or new_folder(spark, "patients_parquet")
    typed = type_patients(raw_patients(spark, data_dir)).select(*PATIENT_COLUMNS)
    return format_round_trip(spark, typed, csv_dir, parquet_dir)


def patient_csv_lossless_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export raw patient rows to headered CSV and read them back with every value unchanged.

    Uses the lossless CSV options: NULL and the empty string stay distinct,
    blanks, commas, quotes, backslashes and line breaks survive. The folder
    must not exist.
    """
    out_dir = out_dir or new_folder(spark, "patients_lossless_csv")
    write_csv(raw_patients(spark, data_dir).select(*PATIENT_COLUMNS), out_dir, lossless=True)
    return read_csv(spark, out_dir, schema=text_schema(PATIENT_COLUMNS), lossless=True)


# Reference SQL over tables registered under their names.

PATIENT_TYPED_SQL = "SELECT " + ", ".join(
    f"{date_sql(c)} AS {c}" if c in PATIENT_DATES else c for c in PATIENT_COLUMNS
) + " FROM patient_info"

PROVINCE_DAILY_CASES_SQL = f"""
SELECT province, d AS date, count(*) AS num_patients
FROM (SELECT province, {date_sql('confirmed_date')} AS d FROM patient_info) WHERE d IS NOT NULL GROUP BY ALL
"""

PATIENT_CURRENT_STATE_SQL = f"""
WITH v AS (SELECT {", ".join(PATIENT_COLUMNS)}, count(*) AS copies FROM patient_info GROUP BY ALL),
r AS (SELECT patient_id, state, {date_sql('released_date')} AS rd, copies,
             CASE state WHEN 'isolated' THEN 1 WHEN 'released' THEN 2 WHEN 'deceased' THEN 3 ELSE 0 END AS lvl
      FROM v),
best AS (SELECT patient_id, state FROM (
           SELECT patient_id, state,
                  row_number() OVER (PARTITION BY patient_id ORDER BY lvl DESC, state DESC) AS rn
           FROM r) WHERE rn = 1),
totals AS (SELECT patient_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions FROM r GROUP BY patient_id)
SELECT b.patient_id, b.state,
       (SELECT max(r.rd) FROM r WHERE r.patient_id = b.patient_id AND r.state = b.state) AS released_date,
       t.n_rows, t.n_versions
FROM best b JOIN totals t ON b.patient_id = t.patient_id
"""


def _invalid_sql(c: str) -> str:
    return f"(NOT {blank_sql(c)} AND {date_sql(c)} IS NULL)"


PATIENT_VALIDATION_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN {_invalid_sql('confirmed_date')} THEN 'confirmed_date_invalid' END,
      CASE WHEN {blank_sql('confirmed_date')} THEN 'confirmed_date_missing' END,
      CASE WHEN {_invalid_sql('symptom_onset_date')} OR {_invalid_sql('released_date')}
                OR {_invalid_sql('deceased_date')} THEN 'other_date_invalid' END,
      CASE WHEN {blank_sql('province')} THEN 'province_missing' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM patient_info)
WHERE len(reasons) > 0
"""

PATIENT_RETYPE_ROUND_TRIP_SQL = " UNION ALL ".join(
    f"SELECT '{fmt}' AS format, '{c}' AS column_name, "
    f"'{'date' if c in PATIENT_DATES else 'string'}' AS dtype_written, "
    f"'{'date' if (c in PATIENT_DATES and fmt == 'parquet') else 'string'}' AS dtype_read, "
    f"count({date_sql(c) if c in PATIENT_DATES else c}) AS n_non_null FROM patient_info"
    for fmt in ("csv", "parquet")
    for c in PATIENT_COLUMNS
)

PATIENT_CSV_LOSSLESS_ROUND_TRIP_SQL = "SELECT " + ", ".join(PATIENT_COLUMNS) + " FROM patient_info"

PROVINCE_CASE_OUTCOMES_SQL = f"""
WITH s AS ({PATIENT_CURRENT_STATE_SQL}),
h AS (SELECT patient_id, min(province) AS province FROM patient_info GROUP BY patient_id),
p AS (SELECT h.province, s.state FROM s JOIN h ON s.patient_id = h.patient_id)
SELECT province, count(*) AS n_patients,
       count(*) FILTER (WHERE state = 'isolated') AS n_isolated,
       count(*) FILTER (WHERE state = 'released') AS n_released,
       count(*) FILTER (WHERE state = 'deceased') AS n_deceased,
       CASE WHEN count(*) FILTER (WHERE state IN ('released', 'deceased')) > 0
            THEN count(*) FILTER (WHERE state = 'deceased')::DOUBLE
                 / count(*) FILTER (WHERE state IN ('released', 'deceased')) END AS deceased_share
FROM p GROUP BY province
"""

PATIENT_STATE_SQL = f"SELECT patient_id, state, released_date, n_rows FROM ({PATIENT_CURRENT_STATE_SQL})"
