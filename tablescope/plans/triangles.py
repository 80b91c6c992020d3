"""Exact integer right-angle check over rows of three sides.

The sides are taken from line items: ``a`` is the line number, ``b`` the
line number plus one and ``c`` the quantity truncated toward zero. The test
is exact integer arithmetic, never floating point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import is_right_triangle
from ..sources.tables import read_table


def right_triangle_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(l_orderkey, l_linenumber, a, b, c, is_right)`` for every line item."""
    items = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity")
    sides = items.select(
        "l_orderkey",
        "l_linenumber",
        F.col("l_linenumber").cast("bigint").alias("a"),
        (F.col("l_linenumber").cast("bigint") + F.lit(1)).alias("b"),
        F.col("l_quantity").try_cast("bigint").alias("c"),
    )
    return sides.withColumn("is_right", is_right_triangle("a", "b", "c"))


RIGHT_TRIANGLE_CHECK_SQL = """
SELECT l_orderkey, l_linenumber, a, b, c, (a * a + b * b = c * c) AS is_right
FROM (SELECT l_orderkey, l_linenumber, CAST(l_linenumber AS BIGINT) AS a, CAST(l_linenumber AS BIGINT) + 1 AS b,
             CAST(trunc(l_quantity) AS BIGINT) AS c
      FROM lineitem)
"""
