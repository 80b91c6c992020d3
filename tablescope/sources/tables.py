"""The raw input tables of the epidemic workload and their typed views.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. The three
record tables (patients, weather, search trend) hold text in every column, as
exported from CSV; the ``*_typed`` readers retype them with the strict
parsers, so a bad value becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.parse import parse_date, parse_number

PATIENT_COLUMNS = (
    "patient_id",
    "sex",
    "age",
    "country",
    "province",
    "city",
    "infection_case",
    "infected_by",
    "contact_number",
    "symptom_onset_date",
    "confirmed_date",
    "released_date",
    "deceased_date",
    "state",
)
PATIENT_DATES = ("symptom_onset_date", "confirmed_date", "released_date", "deceased_date")

WEATHER_COLUMNS = (
    "code",
    "province",
    "date",
    "avg_temp",
    "min_temp",
    "max_temp",
    "precipitation",
    "max_wind_speed",
    "most_wind_direction",
    "avg_relative_humidity",
)
WEATHER_MEASURES = WEATHER_COLUMNS[3:]
TEMPERATURES = ("avg_temp", "min_temp", "max_temp")

SEARCH_COLUMNS = ("date", "cold", "flu", "pneumonia", "coronavirus")
SEARCH_MEASURES = SEARCH_COLUMNS[1:]

RECORD_TABLES = ("patient_info", "weather", "search_trend")
# The main date column of each record table.
MAIN_DATE = {"patient_info": "confirmed_date", "weather": "date", "search_trend": "date"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def type_patients(df: DataFrame) -> DataFrame:
    """The four patient date columns as dates; the other ten columns unchanged."""
    return df.withColumns({c: parse_date(c) for c in PATIENT_DATES})


def type_weather(df: DataFrame) -> DataFrame:
    """Weather date as a date and the seven measures as doubles; code and province unchanged."""
    changes = {"date": parse_date("date")}
    changes.update({c: parse_number(c) for c in WEATHER_MEASURES})
    return df.withColumns(changes)


def type_search(df: DataFrame) -> DataFrame:
    """Search-trend date as a date and the four measures as doubles."""
    changes = {"date": parse_date("date")}
    changes.update({c: parse_number(c) for c in SEARCH_MEASURES})
    return df.withColumns(changes).select(*SEARCH_COLUMNS)
