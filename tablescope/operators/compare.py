"""Compare keys across tables and rows across threshold cohorts.

Set questions are answered by grouping rather than joining: each side is
tagged, the tags are unioned and grouped by key, and the counts come from one
aggregate. Grouping treats NULL as a value equal to NULL, which is the set
semantics of ``intersect`` and ``subtract``, and it needs one shuffle with
map-side combining, so a key holding a third of all rows is pre-aggregated
before it moves.

Cohort membership depends only on a row's own values, so for cohorts drawn
from the same table, "distinct rows in A and B" is a filter plus ``distinct``
over one scan instead of a self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_presence(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row per distinct key value on either side: ``(key, in_left, in_right)``."""
    tagged = left.select(F.col(key), F.lit(True).alias("in_left"), F.lit(False).alias("in_right")).unionByName(
        right.select(F.col(key), F.lit(False).alias("in_left"), F.lit(True).alias("in_right"))
    )
    return tagged.groupBy(key).agg(F.max("in_left").alias("in_left"), F.max("in_right").alias("in_right"))


def key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct keys on each side and on both: ``(n_left, n_right, n_both)``; NULL is a key."""
    presence = key_presence(left, right, key)
    return presence.agg(
        F.count_if("in_left").alias("n_left"),
        F.count_if("in_right").alias("n_right"),
        F.count_if(F.col("in_left") & F.col("in_right")).alias("n_both"),
    )


def key_differences(
    left: DataFrame, right: DataFrame, key: str, left_label: str, right_label: str
) -> DataFrame:
    """Keys found on one side only: ``(key, side)`` with the side's label."""
    presence = key_presence(left, right, key)
    side = F.when(F.col("in_left") & ~F.col("in_right"), F.lit(left_label)).when(
        F.col("in_right") & ~F.col("in_left"), F.lit(right_label)
    )
    return presence.select(F.col(key), side.alias("side")).where(F.col("side").isNotNull())


def member(predicate: Column) -> Column:
    """A cohort predicate where NULL means "not in the cohort"."""
    return F.coalesce(predicate, F.lit(False))


def cohort_overlap(df: DataFrame, in_a: Column, in_b: Column) -> DataFrame:
    """Sizes of cohorts A and B, their union, intersection and difference, in one pass.

    ``n_a`` and ``n_b`` count rows (repeats included), ``n_union_all`` is
    their sum; ``n_either``, ``n_both`` and ``n_a_only`` count distinct whole
    rows, NULL equal to NULL.
    """
    a, b = member(in_a), member(in_b)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    flagged = per_row.select("copies", a.alias("a"), b.alias("b"))
    return flagged.agg(
        F.coalesce(F.sum(F.when(F.col("a"), F.col("copies"))), F.lit(0)).alias("n_a"),
        F.coalesce(F.sum(F.when(F.col("b"), F.col("copies"))), F.lit(0)).alias("n_b"),
        F.count_if(F.col("a") | F.col("b")).alias("n_either"),
        F.count_if(F.col("a") & F.col("b")).alias("n_both"),
        F.count_if(F.col("a") & ~F.col("b")).alias("n_a_only"),
    ).select(
        "n_a",
        "n_b",
        (F.col("n_a") + F.col("n_b")).alias("n_union_all"),
        "n_either",
        "n_both",
        "n_a_only",
    )


def cohort_union_all(df: DataFrame, in_a: Column, in_b: Column) -> DataFrame:
    """Every row of A and every row of B, repeats kept: a row in both appears twice.

    One scan: each row is emitted once per cohort it belongs to.
    """
    tags = F.array(F.when(member(in_a), F.lit(1)), F.when(member(in_b), F.lit(2)))
    return (
        df.select("*", F.explode(tags).alias("_cohort"))
        .where(F.col("_cohort").isNotNull())
        .drop("_cohort")
    )


def cohort_intersection(df: DataFrame, in_a: Column, in_b: Column) -> DataFrame:
    """Distinct whole rows in both A and B."""
    return df.where(member(in_a) & member(in_b)).distinct()


def cohort_difference(df: DataFrame, in_a: Column, in_b: Column) -> DataFrame:
    """Distinct whole rows in A and not in B; a row whose B measure is NULL stays."""
    return df.where(member(in_a) & ~member(in_b)).distinct()


def cohort_date_ranges(df: DataFrame, date_col: str, in_a: Column, in_b: Column) -> DataFrame:
    """Earliest and latest date of A, B and their intersection: ``(cohort, min_date, max_date)``."""
    a, b = member(in_a), member(in_b)
    d = F.col(date_col)
    cohorts = (("a", a), ("b", b), ("both", a & b))
    aggs = []
    for name, inside in cohorts:
        aggs += [F.min(F.when(inside, d)).alias(f"min_{name}"), F.max(F.when(inside, d)).alias(f"max_{name}")]
    rows = [
        F.struct(
            F.lit(name).alias("cohort"),
            F.col(f"min_{name}").alias("min_date"),
            F.col(f"max_{name}").alias("max_date"),
        )
        for name, _ in cohorts
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def co_exceedance(df: DataFrame, pairs, threshold: float) -> DataFrame:
    """Rows where both measures of a pair reach the threshold, one output row per pair and row.

    ``(col_a, col_b, *df.columns)``; one scan emits the qualifying pairs of
    each row, NULL never qualifies.
    """
    t = F.lit(threshold)
    hits = F.array(
        *[
            F.when(member((F.col(a) >= t) & (F.col(b) >= t)), F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b")))
            for a, b in pairs
        ]
    )
    return (
        df.select(F.explode(hits).alias("_pair"), *df.columns)
        .where(F.col("_pair").isNotNull())
        .select("_pair.col_a", "_pair.col_b", *df.columns)
    )
