"""Small tables written inline as literal rows, built inside the JVM.

Used for lookup lists and result grids whose rows come from parameters. The
rows become literal expressions of one projection, so nothing is serialised
from Python and the optimizer sees the table's exact size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def inline_table(spark: SparkSession, rows, columns) -> DataFrame:
    """A table of ``rows`` (tuples of Python literals) with the given column names."""
    structs = [F.struct(*[F.lit(v).alias(c) for v, c in zip(row, columns)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
