"""Ordinary least squares from the moments of a table.

One aggregate over the rows gives counts, means and covariances, whatever the
number of rows. That single row is solved for the coefficients by sweeping the
terms one after the other, as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of a term's variance that the terms before it must leave open for it to count as independent.
INDEPENDENT = 1e-10


def swept(matrix: DataFrame, size: int, terms: int) -> DataFrame:
    """Sweep the first ``terms`` columns of the symmetric matrix in columns ``m0_0`` to ``m{size-1}_{size-1}``.

    Then the upper left block is the terms' inverse, the last column holds their
    slopes and the last element what they leave of the target's variance. All are NULL if a term depends on others.
    """
    for k in range(terms):
        pivot = F.when(F.col(f"m{k}_{k}") > INDEPENDENT, F.col(f"m{k}_{k}"))

        def element(i: int, j: int, k: int = k) -> Column:
            if i == j == k:
                return 1 / F.col("pivot")
            if i == k:
                return F.col(f"m{k}_{j}") / F.col("pivot")
            if j == k:
                return -F.col(f"m{i}_{k}") / F.col("pivot")
            return F.col(f"m{i}_{j}") - F.col(f"m{i}_{k}") * F.col(f"m{k}_{j}") / F.col("pivot")

        cells = [(i, j) for i in range(size) for j in range(size)]
        kept = [c for c in matrix.columns if not c.startswith("m") and c != "pivot"]
        matrix = matrix.withColumn("pivot", pivot).select(*kept, *(element(i, j).alias(f"m{i}_{j}") for i, j in cells))
    return matrix


def least_squares(df: DataFrame, target: str, measures) -> DataFrame:
    """Regress ``target`` on ``measures`` with an intercept: ``(term, coefficient, std_error, r_squared, n_obs)``.

    Rows with a NULL in any of the columns take no part. With too few rows to
    estimate the error, or linearly dependent terms, all but ``term`` and
    ``n_obs`` are NULL; ``r_squared`` is also NULL for a constant target.
    """
    columns = [*measures, target]
    last = len(measures)
    cells = [(i, j) for i in range(last + 1) for j in range(last + 1)]
    moments = (
        df.select(*(F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(columns)))
        .dropna()
        .agg(
            F.count(F.lit(1)).alias("n"),
            *(F.avg(f"x{i}").alias(f"avg{i}") for i in range(last + 1)),
            *(F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}_{j}") for i, j in cells if i <= j),
        )
    )
    # Terms are scaled to variance 1, so that their units do not matter. A constant one has no scale and solves nothing.
    scales = [F.sqrt(F.nullif(F.col(f"c{i}_{i}"), F.lit(0.0))).alias(f"scale{i}") for i in range(last)]
    scaled = moments.select("*", *scales, F.lit(1.0).alias(f"scale{last}"))
    matrix = scaled.select(
        "n", *(f"avg{i}" for i in range(last + 1)), *(f"scale{i}" for i in range(last)), F.col(f"c{last}_{last}").alias("variance"),
        *((F.col(f"c{min(i, j)}_{max(i, j)}") / F.col(f"scale{i}") / F.col(f"scale{j}")).alias(f"m{i}_{j}") for i, j in cells),
    )
    solved = swept(matrix, last + 1, last)

    slopes = [F.col(f"m{i}_{last}") / F.col(f"scale{i}") for i in range(last)]
    left = F.col(f"m{last}_{last}")
    unexplained = F.when(left < 0, 0.0).otherwise(left)
    enough = F.col("n") >= last + 2
    noise = unexplained / F.when(enough, F.col("n") - last - 1)
    centre = sum(
        F.col(f"avg{i}") * F.col(f"avg{j}") * F.col(f"m{i}_{j}") / F.col(f"scale{i}") / F.col(f"scale{j}")
        for i in range(last) for j in range(last)
    )
    intercept = F.col(f"avg{last}") - sum(slope * F.col(f"avg{i}") for i, slope in enumerate(slopes))
    rows = [("intercept", intercept, noise * (1 + centre))]
    rows += [(name, slopes[i], noise * F.col(f"m{i}_{i}") / F.col(f"scale{i}") ** 2) for i, name in enumerate(measures)]

    def fitted(name: str, coefficient: Column, error: Column) -> Column:
        known = noise.isNotNull() & coefficient.isNotNull()
        return F.struct(
            F.lit(name).alias("term"), F.when(known, coefficient).alias("coefficient"), F.when(known, F.sqrt(error)).alias("std_error")
        )

    explained = F.when(enough, 1 - unexplained / F.nullif("variance", F.lit(0.0)))
    terms = solved.select(F.explode(F.array(*(fitted(*row) for row in rows))).alias("fit"), explained.alias("r_squared"), F.col("n").alias("n_obs"))
    return terms.select("fit.*", "r_squared", "n_obs")
