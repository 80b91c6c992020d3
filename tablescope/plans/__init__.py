"""Named analyses over the epidemic tables, each ``(spark, data_dir, **params) -> DataFrame``.

``data_dir`` is the folder holding ``<table>.parquet`` for each input table.
"""

from . import books, customers, overview, panels, patients, search, streams, triangles, weather

__all__ = ["books", "customers", "overview", "panels", "patients", "search", "streams", "triangles", "weather"]
