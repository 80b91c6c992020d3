"""Least squares from moments: equal to numpy's solver, and NULL where there is no answer."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_root
from tablescope.operators.regression import least_squares
from tablescope.plans import panels
from tablescope.sources.tables import read_table


def _fit(rows):
    x = np.column_stack([np.ones(len(rows)), [r[1:] for r in rows]]).astype(float)
    y = np.array([r[0] for r in rows], float)
    coefficients, *_ = np.linalg.lstsq(x, y, rcond=None)
    left = y - x @ coefficients
    noise = left @ left / (len(y) - x.shape[1])
    errors = np.sqrt(noise * np.diag(np.linalg.inv(x.T @ x)))
    return coefficients, errors, 1 - left @ left / ((y - y.mean()) ** 2).sum()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weather_regression_equals_numpy(spark, scale):
    folder = str(data_root() / scale)
    tables = [read_table(spark, folder, name) for name in ("patient_info", "weather")]
    panel = panels.province_months(*tables, panels.CLIMATE).select("num_patients", *panels.CLIMATE).dropna()
    rows = [tuple(r) for r in panel.collect()]
    coefficients, errors, r_squared = _fit(rows)
    got = panels.monthly_cases_weather_regression(spark, folder).collect()
    assert [r.term for r in got] == ["intercept", *panels.CLIMATE]
    assert [r.coefficient for r in got] == pytest.approx(list(coefficients), rel=1e-6)
    assert [r.std_error for r in got] == pytest.approx(list(errors), rel=1e-6)
    assert {r.n_obs for r in got} == {len(rows)}
    assert got[0].r_squared == pytest.approx(r_squared, rel=1e-6)


@pytest.mark.parametrize(
    "rows, n",
    [
        ([], 0),
        ([(1.0, 1.0, 2.0), (2.0, 3.0, 1.0), (4.0, 0.0, 1.0)], 3),
        ([(float(i * i), float(i), 2.0 * i + 1) for i in range(9)], 9),
        ([(float(i * i), float(i), 5.0) for i in range(9)], 9),
        ([(1.0, None, 2.0)] * 9, 0),
    ],
    ids=["empty", "too few", "dependent", "constant measure", "nulls"],
)
def test_no_answer_is_null(spark, rows, n):
    got = least_squares(spark.createDataFrame(rows, "y double, a double, b double"), "y", ["a", "b"]).collect()
    assert [tuple(r) for r in got] == [(term, None, None, None, n) for term in ("intercept", "a", "b")]


def test_constant_target_has_no_r_squared(spark):
    rows = [(3.0, float(i), float(i * i)) for i in range(9)]
    got = least_squares(spark.createDataFrame(rows, "y double, a double, b double"), "y", ["a", "b"]).collect()
    assert [r.coefficient for r in got] == pytest.approx([3.0, 0.0, 0.0])
    assert all(r.r_squared is None for r in got)
