"""First looks at the raw record tables: sizes, types, missing dates, coverage, keys.

These answer "what did we load?" before any analysis: how many rows each
table has, which text columns really hold numbers or dates, how many dates
are missing, what span each table covers, and which provinces the tables
share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date
from ..functions.sql import date_sql, number_sql
from ..operators import compare, profile
from ..sources.tables import MAIN_DATE, PATIENT_COLUMNS, RECORD_TABLES, SEARCH_COLUMNS, WEATHER_COLUMNS, read_table

PREVIEW_TABLES = ("patient_info", "weather", "search_trend", "book_lines")


def _records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RECORD_TABLES}


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n_rows)`` for each record table, repeated rows included."""
    return profile.row_counts(_records(spark, data_dir))


def raw_type_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column, values present and values that parse as a number or a date."""
    return profile.union_all([profile.type_audit(df, name) for name, df in _records(spark, data_dir).items()])


def date_null_audit_with_cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The audit table and, per table, its parsed main date column with NULLs removed."""
    audits, cleaned = [], {}
    for name, df in _records(spark, data_dir).items():
        audit, dates = profile.null_audit(df, MAIN_DATE[name], name)
        audits.append(audit)
        cleaned[name] = dates
    return profile.union_all(audits), cleaned


def date_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, n_before, n_after, n_dropped)`` for the main date column of each record table."""
    return date_null_audit_with_cleaned(spark, data_dir)[0]


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(label, min_date, max_date)``: first and last parsed date of each record table."""
    return profile.union_all(
        [profile.date_coverage(df, parse_date(MAIN_DATE[name]), name) for name, df in _records(spark, data_dir).items()]
    )


def raw_table_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """``(table_name, row)``: the first ``n`` rows of each raw table as JSON, to eyeball values."""
    tables = [(t, read_table(spark, data_dir, t)) for t in PREVIEW_TABLES]
    return profile.union_all([profile.preview(df, t, n) for t, df in tables])


def _provinces(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The province column."""
    return read_table(spark, data_dir, table).select("province")


def province_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_left, n_right, n_both)``: distinct provinces in patients, weather and both; NULL is a value."""
    return compare.key_overlap(
        _provinces(spark, data_dir, "patient_info"), _provinces(spark, data_dir, "weather"), "province"
    )


def province_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(province, side)``: provinces found only in patients or only in weather."""
    return compare.key_differences(
        _provinces(spark, data_dir, "patient_info"),
        _provinces(spark, data_dir, "weather"),
        "province",
        "patients_only",
        "weather_only",
    )


def distinct_patient_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct patient province text, exactly as stored; NULL once if present."""
    return _provinces(spark, data_dir, "patient_info").distinct()


def count_patient_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(n_distinct, n_distinct_non_null)``: distinct provinces with and without NULL."""
    return distinct_patient_provinces(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_distinct"), F.count("province").alias("n_distinct_non_null")
    )


# Reference SQL over tables registered under their names.

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS label, count(*) AS n_rows FROM {t}" for t in RECORD_TABLES
)

_COLUMNS = {"patient_info": PATIENT_COLUMNS, "weather": WEATHER_COLUMNS, "search_trend": SEARCH_COLUMNS}

RAW_TYPE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'string' AS dtype, count({c}) AS n_non_null, "
    f"count({number_sql(c)}) AS n_numeric, count({date_sql(c)}) AS n_date FROM {t}"
    for t, cols in _COLUMNS.items()
    for c in cols
)

DATE_NULL_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS label, count(*) AS n_before, count({date_sql(MAIN_DATE[t])}) AS n_after, "
    f"count(*) - count({date_sql(MAIN_DATE[t])}) AS n_dropped FROM {t}"
    for t in RECORD_TABLES
)

DATE_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS label, min({date_sql(MAIN_DATE[t])}) AS min_date, max({date_sql(MAIN_DATE[t])}) AS max_date FROM {t}"
    for t in RECORD_TABLES
)

_PROVINCE_SETS_SQL = """
WITH l AS (SELECT DISTINCT province FROM patient_info),
r AS (SELECT DISTINCT province FROM weather)
"""

PROVINCE_OVERLAP_SQL = _PROVINCE_SETS_SQL + """
SELECT (SELECT count(*) FROM l) AS n_left, (SELECT count(*) FROM r) AS n_right,
       (SELECT count(*) FROM (SELECT * FROM l INTERSECT SELECT * FROM r)) AS n_both
"""

PROVINCE_DIFFERENCES_SQL = _PROVINCE_SETS_SQL + """
SELECT province, 'patients_only' AS side FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT province, 'weather_only' FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
"""

DISTINCT_PATIENT_PROVINCES_SQL = "SELECT DISTINCT province FROM patient_info"

COUNT_PATIENT_PROVINCES_SQL = (
    "SELECT count(*) AS n_distinct, count(province) AS n_distinct_non_null "
    "FROM (SELECT DISTINCT province FROM patient_info)"
)
