"""Roll tables up to a shared grain (day, province-month) and align them by key.

Each side is aggregated before the join, so the join sees one row per key
and per side. Aggregates are partial-then-final, so a province or day holding
a large share of the rows is combined on the map side before any shuffle.
The join strategy is left to Spark: adaptive execution measures the rolled-up
sides at run time and broadcasts one only when it is actually small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .stats import mean, pearson


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to ``spark.sql.shuffle.partitions`` tasks, for grouping by keys that hardly repeat.

    Later groupings by these and more columns need no further shuffle. The number of tasks is
    fixed, as small shuffled data can take much memory once grouped, and tasks are merged by its size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def count_by(df: DataFrame, keys, name: str) -> DataFrame:
    """Rows per key, repeats included: ``(*keys, name)``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, keys, value: Column | str, name: str, count_name: str | None = None) -> DataFrame:
    """Plain mean of the non-NULL values per key, every row weighted equally (see ``stats.mean``)."""
    v = F.col(value) if isinstance(value, str) else value
    aggs = [mean(v).alias(name)]
    if count_name:
        aggs.append(F.count(v).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def align(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Inner join by column names, one copy of each key column; NULL keys match nothing."""
    return left.join(right, list(keys), "inner")


def panel_corr(panel: DataFrame, a: str, b: str) -> DataFrame:
    """``(n, corr)``: panel rows and the correlation over rows where both are non-NULL."""
    return panel.agg(F.count(F.lit(1)).alias("n"), pearson(a, b).alias("corr"))


def panel_corr_by(panel: DataFrame, by, a: str, b: str, n_name: str = "n") -> DataFrame:
    """``panel_corr`` per group: ``(*by, n_name, corr)``."""
    return panel.groupBy(*by).agg(F.count(F.lit(1)).alias(n_name), pearson(a, b).alias("corr"))
