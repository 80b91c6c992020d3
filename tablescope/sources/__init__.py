"""Table readers, file formats and shared scratch folders."""

from .files import (
    format_round_trip,
    read_csv,
    read_lines,
    read_parquet,
    text_schema,
    write_csv,
    write_lines,
    write_parquet,
)
from .inline import inline_table
from .scratch import new_folder, shared_root
from .tables import (
    PATIENT_COLUMNS,
    SEARCH_COLUMNS,
    SEARCH_MEASURES,
    WEATHER_COLUMNS,
    WEATHER_MEASURES,
    read_table,
    type_patients,
    type_search,
    type_weather,
)

__all__ = [
    "PATIENT_COLUMNS",
    "SEARCH_COLUMNS",
    "SEARCH_MEASURES",
    "WEATHER_COLUMNS",
    "WEATHER_MEASURES",
    "format_round_trip",
    "inline_table",
    "new_folder",
    "read_csv",
    "read_lines",
    "read_parquet",
    "read_table",
    "shared_root",
    "text_schema",
    "type_patients",
    "type_search",
    "type_weather",
    "write_csv",
    "write_lines",
    "write_parquet",
]
