"""Row-level column helpers: clamping, month keys, gaps and the triangle test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date; NULL for a NULL date."""
    return F.date_format(_col(d), "yyyy-MM")


def to_int(x: Column | str) -> Column:
    """Integer part, truncated toward zero (7.7 gives 7, -7.7 gives -7).

    Text goes through a double first, so ``'7.7'`` gives 7; overflow, NaN and
    unparseable text give NULL instead of failing the job.
    """
    return _col(x).try_cast("double").try_cast("int")


def clip(x: Column | str, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Clamp into ``[lo, hi]``; NULL stays NULL and NaN stays NaN.

    ``least(greatest(x, lo), hi)`` would turn NULL into ``lo`` and NaN into
    ``hi`` (Spark orders NaN above every number), so both are tested first.
    """
    x = _col(x)
    return (
        F.when(x.isNull() | F.isnan(x), x)
        .when(x < F.lit(lo), F.lit(lo).cast("double"))
        .when(x > F.lit(hi), F.lit(hi).cast("double"))
        .otherwise(x)
    )


def total(*cols: Column | str) -> Column:
    """Sum of several columns; NULL when any of them is NULL."""
    out = _col(cols[0])
    for c in cols[1:]:
        out = out + _col(c)
    return out


def sum_minus_target(parts, target: Column | str) -> Column:
    """``(p1 + p2 + ...) - target``; NULL when any input is NULL."""
    return total(*parts) - _col(target)


def exceeds(parts, target: Column | str) -> Column:
    """1 when the parts together are strictly greater than the target, else 0; NULL on NULL input."""
    return (total(*parts) > _col(target)).cast("int")


def is_right_triangle(a: Column | str, b: Column | str, c: Column | str) -> Column:
    """True exactly when ``a*a + b*b == c*c`` for integer sides, ``c`` the hypotenuse.

    Computed as ``a*a == c*c - b*b`` in ``DECIMAL(38,0)``: every term of that
    form stays below 10^38 for 64-bit inputs, so there is no rounding and no
    overflow. Sides need not be positive; NULL when any side is NULL.
    """

    def wide(x):
        return _col(x).cast("decimal(38,0)")

    return (wide(a) * wide(a)) == (wide(c) * wide(c) - wide(b) * wide(b))
