"""Reading the corpus tables and cutting lineage through written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.scratch import new_folder
from ..sources.tables import table_path

# The white space that separates words: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    stages, and tasks lost with an executor, start from the table."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
