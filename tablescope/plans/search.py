"""Analyses of daily search interest for four illness terms.

The search-trend table is small (one row per day) but every analysis here is
written as it would run on a large table: one scan, one aggregate, results
turned into rows afterwards. Each function takes the session and the folder
holding the tables; ``*_SQL`` constants state the same result in plain SQL
over tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import clip, exceeds, sum_minus_target
from ..functions.sql import corr_sql, date_sql, mean_sql, number_sql
from ..operators import compare, stats
from ..sources.inline import inline_table
from ..sources.tables import SEARCH_MEASURES, read_table, type_search

CUTOFF = "2020-01-01"
PROBS = (0.25, 0.5, 0.9)
# Pairs of terms compared for days when both are high.
CO_EXCEEDANCE_PAIRS = (("cold", "flu"), ("cold", "pneumonia"), ("coronavirus", "flu"), ("coronavirus", "pneumonia"))


def typed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed search rows; one row per day, so the table stays small."""
    return type_search(read_table(spark, data_dir, "search_trend"))


def search_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-trend rows with the date and four measures retyped; nothing dropped."""
    return typed_search(spark, data_dir)


def search_before_cutoff(spark: SparkSession, data_dir: str, cutoff: str = "2019-03-08") -> DataFrame:
    """Typed rows dated strictly before ``cutoff``; NULL dates excluded, repeats kept."""
    return typed_search(spark, data_dir).where(F.col("date") < F.lit(cutoff).cast("date"))


def search_clipped(spark: SparkSession, data_dir: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Typed rows with every measure clamped into ``[lo, hi]``; NULL and NaN kept."""
    df = typed_search(spark, data_dir)
    return df.withColumns({m: clip(m, lo, hi) for m in SEARCH_MEASURES})


def search_row_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, cold+flu+pneumonia minus coronavirus, and whether the sum is larger."""
    parts = ("cold", "flu", "pneumonia")
    return typed_search(spark, data_dir).select(
        "date",
        sum_minus_target(parts, "coronavirus").alias("sum_minus_target"),
        exceeds(parts, "coronavirus").alias("exceeds"),
    )


def search_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of measures over all rows, NULL pairs skipped."""
    return stats.corr_pairs(typed_search(spark, data_dir), SEARCH_MEASURES, nulls="drop")


def search_corr_matrix_nulls_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of measures with a missing value counted as 0."""
    return stats.corr_pairs(typed_search(spark, data_dir), SEARCH_MEASURES, nulls="zero")


def search_period_corr(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Correlation of every pair of measures before and from ``cutoff`` (12 rows)."""
    return stats.period_corr(typed_search(spark, data_dir), "date", SEARCH_MEASURES, cutoff)


def search_period_quantiles(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, probs=PROBS, accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles of each measure before and from ``cutoff`` (24 rows)."""
    return stats.period_approx_quantiles(typed_search(spark, data_dir), "date", SEARCH_MEASURES, probs, cutoff, accuracy)


def search_period_quantiles_exact(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF, probs=PROBS
) -> DataFrame:
    """Exact quantiles (observed values) of each measure before and from ``cutoff`` (24 rows)."""
    df = typed_search(spark, data_dir).withColumn("period", stats.period_of("date", cutoff))
    long = stats.unpivot_values(df.where(F.col("period").isNotNull()), SEARCH_MEASURES, keep=["period"])
    found = stats.exact_quantiles(long, ["period", "measure"], probs).drop("n_values")
    grid = inline_table(
        spark, [(p, m, float(q)) for p in stats.PERIODS for m in SEARCH_MEASURES for q in probs], ["period", "measure", "prob"]
    )
    return grid.join(found, ["period", "measure", "prob"], "left").select("period", "measure", "prob", "value")


def search_dominance_stats(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """From ``cutoff``, how often and by how much cold+flu+pneumonia outweigh coronavirus."""
    df = typed_search(spark, data_dir).where(F.col("date") >= F.lit(cutoff).cast("date"))
    return stats.dominance(df, ("cold", "flu", "pneumonia"), "coronavirus")


def _cohorts(t_a: float, t_b: float):
    return F.col("cold") >= F.lit(t_a), F.col("coronavirus") >= F.lit(t_b)


def search_cohort_overlap(spark: SparkSession, data_dir: str, t_a: float = 1.0, t_b: float = 1.0) -> DataFrame:
    """Sizes of the high-cold and high-coronavirus cohorts, their union, intersection and difference."""
    return compare.cohort_overlap(typed_search(spark, data_dir), *_cohorts(t_a, t_b))


def search_cohort_date_ranges(spark: SparkSession, data_dir: str, t_a: float = 1.0, t_b: float = 1.0) -> DataFrame:
    """Date span of each cohort and of their intersection."""
    return compare.cohort_date_ranges(typed_search(spark, data_dir), "date", *_cohorts(t_a, t_b))


def search_cohort_union_all(spark: SparkSession, data_dir: str, t_a: float = 1.0, t_b: float = 1.0) -> DataFrame:
    """Every row of both cohorts, duplicates kept."""
    return compare.cohort_union_all(typed_search(spark, data_dir), *_cohorts(t_a, t_b))


def search_cohort_intersection(spark: SparkSession, data_dir: str, t_a: float = 1.0, t_b: float = 1.0) -> DataFrame:
    """Distinct rows in both cohorts."""
    return compare.cohort_intersection(typed_search(spark, data_dir), *_cohorts(t_a, t_b))


def search_cohort_difference(spark: SparkSession, data_dir: str, t_a: float = 1.0, t_b: float = 1.0) -> DataFrame:
    """Distinct rows in the high-cold cohort but not the high-coronavirus one."""
    return compare.cohort_difference(typed_search(spark, data_dir), *_cohorts(t_a, t_b))


def search_co_exceedance(spark: SparkSession, data_dir: str, threshold: float = 1.0) -> DataFrame:
    """Rows where both terms of a pair reach ``threshold``, for four pairs of terms."""
    return compare.co_exceedance(typed_search(spark, data_dir), CO_EXCEEDANCE_PAIRS, threshold)


# Reference SQL over tables registered under their names.

TYPED_SEARCH_SQL = (
    f"SELECT {date_sql('date')} AS date, "
    + ", ".join(f"{number_sql(m)} AS {m}" for m in SEARCH_MEASURES)
    + " FROM search_trend"
)

SEARCH_TYPED_SQL = TYPED_SEARCH_SQL

SEARCH_BEFORE_CUTOFF_SQL = f"SELECT * FROM ({TYPED_SEARCH_SQL}) WHERE date < DATE '2019-03-08'"

SEARCH_CLIPPED_SQL = (
    f"SELECT date, "
    + ", ".join(
        f"CASE WHEN {m} IS NULL OR isnan({m}) THEN {m} WHEN {m} < 0 THEN 0.0 WHEN {m} > 1 THEN 1.0 ELSE {m} END AS {m}"
        for m in SEARCH_MEASURES
    )
    + f" FROM ({TYPED_SEARCH_SQL})"
)

SEARCH_ROW_GAPS_SQL = f"""
SELECT date, (cold + flu + pneumonia) - coronavirus AS sum_minus_target,
       CAST(CASE WHEN cold + flu + pneumonia > coronavirus THEN 1
                 WHEN cold + flu + pneumonia <= coronavirus THEN 0 END AS INTEGER) AS exceeds
FROM ({TYPED_SEARCH_SQL})
"""

_PAIRS = [(a, b) for i, a in enumerate(SEARCH_MEASURES) for b in SEARCH_MEASURES[i + 1:]]

SEARCH_CORR_MATRIX_SQL = f"WITH s AS ({TYPED_SEARCH_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {corr_sql(a, b)} AS corr FROM s" for a, b in _PAIRS
)

SEARCH_CORR_MATRIX_NULLS_AS_ZERO_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"coalesce({m}, 0.0) AS {m}" for m in SEARCH_MEASURES)
    + f" FROM ({TYPED_SEARCH_SQL})) "
    + " UNION ALL ".join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {corr_sql(a, b)} AS corr FROM s" for a, b in _PAIRS)
)

_PERIOD_SQL = (
    "CASE WHEN date < DATE '2020-01-01' THEN 'pre' WHEN date >= DATE '2020-01-01' THEN 'post' END"
)

SEARCH_PERIOD_CORR_SQL = f"WITH s AS (SELECT *, {_PERIOD_SQL} AS period FROM ({TYPED_SEARCH_SQL})) " + " UNION ALL ".join(
    f"SELECT '{p}' AS period, '{a}' AS col_a, '{b}' AS col_b, "
    + corr_sql(f"CASE WHEN period = '{p}' THEN {a} END", f"CASE WHEN period = '{p}' THEN {b} END")
    + " AS corr FROM s"
    for p in ("pre", "post")
    for a, b in _PAIRS
)

SEARCH_PERIOD_QUANTILES_EXACT_SQL = f"""
WITH s AS (SELECT *, {_PERIOD_SQL} AS period FROM ({TYPED_SEARCH_SQL})),
long AS ({" UNION ALL ".join(f"SELECT period, '{m}' AS measure, {m} AS value FROM s WHERE period IS NOT NULL AND {m} IS NOT NULL" for m in SEARCH_MEASURES)}),
c AS (SELECT period, measure, value, count(*) AS k FROM long GROUP BY period, measure, value),
r AS (SELECT period, measure, value,
             sum(k) OVER (PARTITION BY period, measure ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(k) OVER (PARTITION BY period, measure) AS n
      FROM c),
grid AS (SELECT * FROM (VALUES ('pre'), ('post')) p(period),
                       (VALUES ('cold'), ('flu'), ('pneumonia'), ('coronavirus')) m(measure),
                       (VALUES (0.25), (0.5), (0.9)) q(prob))
SELECT g.period, g.measure, CAST(g.prob AS DOUBLE) AS prob,
       (SELECT min(r.value) FROM r WHERE r.period = g.period AND r.measure = g.measure AND r.cum >= g.prob * r.n) AS value
FROM grid g
"""

SEARCH_DOMINANCE_STATS_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE cold + flu + pneumonia > coronavirus) AS n_exceeding,
       max(cold + flu + pneumonia - coronavirus) AS max_sum_minus_target,
       {mean_sql('coronavirus - (cold + flu + pneumonia)')} AS mean_target_minus_sum
FROM ({TYPED_SEARCH_SQL}) WHERE date >= DATE '2020-01-01'
"""

_COHORTS_SQL = f"""
WITH s AS ({TYPED_SEARCH_SQL}),
a AS (SELECT * FROM s WHERE cold >= 1),
b AS (SELECT * FROM s WHERE coronavirus >= 1)
"""

SEARCH_COHORT_OVERLAP_SQL = _COHORTS_SQL + """
SELECT (SELECT count(*) FROM a) AS n_a,
       (SELECT count(*) FROM b) AS n_b,
       (SELECT count(*) FROM a) + (SELECT count(*) FROM b) AS n_union_all,
       (SELECT count(*) FROM (SELECT * FROM a UNION SELECT * FROM b)) AS n_either,
       (SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)) AS n_both,
       (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b)) AS n_a_only
"""

SEARCH_COHORT_DATE_RANGES_SQL = _COHORTS_SQL + """
SELECT 'a' AS cohort, min(date) AS min_date, max(date) AS max_date FROM a
UNION ALL SELECT 'b', min(date), max(date) FROM b
UNION ALL SELECT 'both', min(date), max(date) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
"""

SEARCH_COHORT_UNION_ALL_SQL = _COHORTS_SQL + "SELECT * FROM a UNION ALL SELECT * FROM b"

SEARCH_COHORT_INTERSECTION_SQL = _COHORTS_SQL + "SELECT * FROM a INTERSECT SELECT * FROM b"

SEARCH_COHORT_DIFFERENCE_SQL = _COHORTS_SQL + "SELECT * FROM a EXCEPT SELECT * FROM b"

SEARCH_CO_EXCEEDANCE_SQL = f"WITH s AS ({TYPED_SEARCH_SQL}) " + " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, * FROM s WHERE {a} >= 1 AND {b} >= 1" for a, b in CO_EXCEEDANCE_PAIRS
)
