"""Correlations, quantiles and period comparisons as single-pass aggregates.

All pairs, all measures and all periods of one question go into one
aggregate, so the input is scanned once; the wide result is then turned into
rows with ``inline``. Grouped variants shuffle only partial aggregates
(co-moments, quantile sketches), so a hot group costs no more than a cold one.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import total
from ..sources.scratch import new_folder


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Decimal type used to sum values exactly before one final rounding to double.
MEAN_DECIMAL = "decimal(38,12)"


def mean(x: Column | str) -> Column:
    """Aggregate: mean of the non-NULL values, summed exactly.

    The values are summed as ``decimal(38,12)``, then the exact total is
    rounded once to a double and divided by the count. The result is the same
    whatever the partitioning or order of the rows, and it is the correctly
    rounded mean for values with up to 12 decimals. When some value does not
    survive the cast (more decimals, too large, NaN or infinite), the ordinary
    double mean is taken.
    """
    x = _col(x)
    exact = x.try_cast(MEAN_DECIMAL)
    total = F.try_sum(exact)
    fits = (F.count_if(exact.cast("double") == x) == F.count(x)) & total.isNotNull()
    return F.when(fits, total.cast("double") / F.count(x)).otherwise(F.avg(x))


def pearson(a: Column | str, b: Column | str) -> Column:
    """Aggregate: Pearson correlation over rows where both values are non-NULL.

    NULL with fewer than two such rows or when a side is constant. ``F.corr``
    raises a division-by-zero error on constant input under ANSI mode; this
    form divides the sample covariance by the product of sample deviations
    with ``try_divide`` instead, which gives the same value otherwise.
    """
    a, b = _col(a), _col(b)
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def column_pairs(columns) -> list[tuple[str, str]]:
    """Every unordered pair, first column first, in listing order."""
    return list(combinations(columns, 2))


def corr_pairs(df: DataFrame, columns, nulls: str = "drop") -> DataFrame:
    """Correlation of every pair of ``columns`` in one aggregate: ``(col_a, col_b, corr)``.

    ``nulls='drop'`` skips rows where either value is NULL; ``nulls='zero'``
    counts a NULL as 0 so every row takes part.
    """
    if nulls not in ("drop", "zero"):
        raise ValueError("nulls must be 'drop' or 'zero'")
    pairs = column_pairs(columns)

    def value(c):
        return F.coalesce(F.col(c), F.lit(0.0)) if nulls == "zero" else F.col(c)

    wide = df.agg(*[pearson(value(a), value(b)).alias(f"corr_{i}") for i, (a, b) in enumerate(pairs)])
    rows = [
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"corr_{i}").alias("corr"))
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.inline(F.array(*rows)))


def period_of(d: Column | str, cutoff: str) -> Column:
    """``pre`` before the cutoff day, ``post`` from it on, NULL for a NULL date."""
    d = _col(d)
    day = F.lit(cutoff).cast("date")
    return F.when(d < day, F.lit("pre")).when(d >= day, F.lit("post"))


PERIODS = ("pre", "post")


def period_corr(df: DataFrame, date_col: str, columns, cutoff: str) -> DataFrame:
    """``corr_pairs`` separately before and from ``cutoff``: ``(period, col_a, col_b, corr)``.

    Both periods are conditional inputs of one aggregate, so every period
    gets its rows even when it is empty (its correlations are then NULL).
    """
    pairs = column_pairs(columns)
    period = period_of(date_col, cutoff)
    aggs, rows = [], []
    for p in PERIODS:
        inside = period == F.lit(p)
        for i, (a, b) in enumerate(pairs):
            name = f"{p}_{i}"
            aggs.append(pearson(F.when(inside, F.col(a)), F.when(inside, F.col(b))).alias(name))
            rows.append(
                F.struct(
                    F.lit(p).alias("period"),
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    F.col(name).alias("corr"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def period_approx_quantiles(
    df: DataFrame, date_col: str, measures, probs, cutoff: str, accuracy: int = 1000
) -> DataFrame:
    """Approximate quantiles per period and measure: ``(period, measure, prob, value)``.

    Uses Spark's mergeable quantile sketch; ``accuracy`` 1000 bounds the rank
    error by 0.1% of the values, inside a 1% tolerance. Values returned are
    observed values, not interpolations.
    """
    period = period_of(date_col, cutoff)
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    aggs, rows = [], []
    for p in PERIODS:
        inside = period == F.lit(p)
        for m in measures:
            name = f"{p}_{m}"
            aggs.append(F.percentile_approx(F.when(inside, F.col(m)), probs_col, accuracy).alias(name))
            for i, prob in enumerate(probs):
                rows.append(
                    F.struct(
                        F.lit(p).alias("period"),
                        F.lit(m).alias("measure"),
                        F.lit(float(prob)).alias("prob"),
                        F.col(name)[i].alias("value"),
                    )
                )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def unpivot_values(df: DataFrame, measures, keep=()) -> DataFrame:
    """Long form ``(*keep, measure, value)`` of the named numeric columns.

    NULL and NaN values are dropped: both count as missing.
    """
    items = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    value = F.col("value")
    return df.select(*keep, F.inline(F.array(*items))).where(value.isNotNull() & ~F.isnan(value))


def _join_groups(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Inner join on ``keys``, in which NULL is a group like any other."""
    right = right.withColumnsRenamed({key: f"right_{key}" for key in keys})
    same = [left[key].eqNullSafe(right[f"right_{key}"]) for key in keys]
    return left.join(right, same).drop(*(f"right_{key}" for key in keys))


def exact_quantiles(long: DataFrame, keys, probs, buckets: int = 64) -> DataFrame:
    """Exact quantiles of ``value`` per ``keys``: ``(*keys, n_values, prob, value)``.

    The quantile for ``p`` is the smallest observed value ``v`` with at least
    ``p`` of the group's values at most ``v``, compared in exact decimal
    arithmetic (``cum >= p * n``).

    No group is ever sorted in one task. The input is reduced to one count
    per distinct value (map-side combined). A quantile sketch over each
    group's distinct values gives up to ``buckets`` value ranges; bucket
    totals and their running offsets form a small table; the running count
    inside each bucket is then a window over that bucket alone. A group with
    very many distinct values is spread over its buckets.

    The counts are written once to the session's shared folder, since bounds,
    totals and ranks all read them: ``long`` is computed a single time.
    """
    keys = list(keys)
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("k"))
    path = new_folder(long.sparkSession, "value-counts")
    counts.write.parquet(path)
    counts = long.sparkSession.read.schema(counts.schema).parquet(path)
    if buckets > 1:
        cuts = [i / buckets for i in range(1, buckets)]
        bounds = counts.groupBy(*keys).agg(
            F.percentile_approx("value", F.array(*[F.lit(c) for c in cuts]), 10 * buckets).alias("bounds")
        )
        bucketed = _join_groups(counts, bounds, keys).select(
            *keys, "value", "k", F.size(F.filter("bounds", lambda b: b < F.col("value"))).alias("bucket")
        )
    else:
        bucketed = counts.withColumn("bucket", F.lit(0))
    totals = bucketed.groupBy(*keys, "bucket").agg(F.sum("k").alias("bucket_n"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        "bucket",
        F.coalesce(F.sum("bucket_n").over(earlier), F.lit(0)).alias("before"),
        F.sum("bucket_n").over(Window.partitionBy(*keys)).alias("n"),
    )
    within = Window.partitionBy(*keys, "bucket").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = _join_groups(bucketed, offsets, [*keys, "bucket"]).select(
        *keys, "value", "n", (F.col("before") + F.sum("k").over(within)).alias("cum")
    )
    picks = []
    for i, p in enumerate(probs):
        share = F.lit(str(p)).cast("decimal(20,10)") * F.col("n").cast("decimal(38,0)")
        picks.append(F.min(F.when(F.col("cum").cast("decimal(38,10)") >= share, F.col("value"))).alias(f"q_{i}"))
    wide = ranked.groupBy(*keys).agg(F.first("n").alias("n_values"), *picks)
    rows = [
        F.struct(F.lit(float(p)).alias("prob"), F.col(f"q_{i}").alias("value")) for i, p in enumerate(probs)
    ]
    return wide.select(*keys, "n_values", F.inline(F.array(*rows)))


def dominance(df: DataFrame, parts, target: str) -> DataFrame:
    """How often and by how much the parts together outweigh the target, in one aggregate.

    ``(n_rows, n_exceeding, max_sum_minus_target, mean_target_minus_sum)``.
    The maximum is of sum minus target and the mean of target minus sum; the
    signs are opposite on purpose and named in the columns. NULL rows never
    count as exceeding; both gaps are NULL when no row has every value.
    """
    s = total(*parts)
    t = F.col(target)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(s > t).alias("n_exceeding"),
        F.max(s - t).alias("max_sum_minus_target"),
        mean(t - s).alias("mean_target_minus_sum"),
    )
