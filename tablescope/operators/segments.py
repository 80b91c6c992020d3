"""Cutting a series into stretches of one level each, by penalised least squares."""

from __future__ import annotations

import numpy as np

# Relative difference up to which two totals count as equal.
TIE = 1e-10


def level_stretches(values: np.ndarray) -> list[int]:
    """Where the stretches of ``values`` begin.

    The summed squared differences from each stretch's mean, plus ``3 * v * ln(n)``
    for every stretch, are least; ``v`` is half the mean squared step between
    neighbours. Ties go to fewer stretches, then to earlier cuts. The work grows
    with the square of the length, which for daily values is bounded by the calendar.
    """
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    penalty = 3 * noise * np.log(n) if n else 0.0
    centred = values - values.mean() if n else values
    total = np.concatenate([[0.0], np.cumsum(centred)])
    square = np.concatenate([[0.0], np.cumsum(centred * centred)])
    slack = TIE * max(square[-1], 1e-6)
    # From the end on: least cost and number of stretches of the rest, and where its second stretch begins.
    cost, count, after = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    for begin in range(n - 1, -1, -1):
        ends = np.arange(begin + 1, n + 1)
        spread = square[ends] - square[begin] - (total[ends] - total[begin]) ** 2 / (ends - begin)
        costs = np.maximum(spread, 0) + penalty + cost[ends]
        least = np.flatnonzero(costs <= costs.min() + slack)
        best = least[np.argmin(count[ends[least]])]
        cost[begin], count[begin], after[begin] = costs[best], 1 + count[ends[best]], ends[best]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(after[at])
    return starts
