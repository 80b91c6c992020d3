"""Level shifts and month spans against plain Python. All series and logs here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from conftest import data_root
from tablescope.operators.segments import level_stretches
from tablescope.plans import export_log
from tablescope.plans.stations import weather_level_shifts


def best_starts(values: list[float]) -> list[int]:
    """The cheapest cuts, by trying all of them."""
    n = len(values)
    noise = sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / (2 * (n - 1)) if n > 1 else 0
    ways = []
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            parts = [values[a:b] for a, b in itertools.pairwise((0, *cuts, n))]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + 3 * noise * math.log(n) * len(parts)
            ways.append((round(cost, 9), count, cuts))
    return [0, *min(ways)[2]]


def test_stretches_match_trying_all_cuts():
    rng = random.Random(8)
    for _ in range(300):
        values = [rng.choice((0, 0, 5)) + rng.choice((0, 0.5, rng.random())) for _ in range(rng.randint(1, 9))]
        assert level_stretches(np.array(values)) == best_starts(values), values
    assert level_stretches(np.full(500, 0.1)) == [0]


def test_planted_shift_is_found_and_steady_stations_have_none(spark, scratch):
    rng = random.Random(9)
    days = [dt.date(2019, 1, 1) + dt.timedelta(d) for d in range(400)]
    rows = []
    for day in days:
        season = 10 * math.sin(day.timetuple().tm_yday / 58)
        for code in range(12):
            moved = 4 if code == 3 and day >= days[150] else 0
            rows.append((str(code), "north", str(day), f"{season + moved + rng.gauss(0, 0.5):.1f}"))
    schema = "code string, province string, date string, avg_temp string"
    spark.createDataFrame([*rows, rows[0], ("9", None, "2019-02-30", "1"), ("9", None, "2019-02-03", "NA")], schema).write.parquet(f"{scratch}/weather.parquet")
    found = {}
    for r in weather_level_shifts(spark, scratch).orderBy("code", "start_date").collect():
        found.setdefault(r.code, []).append(r)
    assert [r.start_date for r in found["3"]] == [days[0], days[150]] and found["3"][0].shift is None
    assert 3 < found["3"][1].shift < 4.5 and found["3"][1].n_days == 250
    assert all(abs(r.shift or 0) < 1 for code, rs in found.items() if code != "3" for r in rs)


def test_month_spans_are_close_and_grow_month_by_month(spark, scratch):
    log = spark.read.parquet(str(data_root() / "sf0.1" / "patient_exports.parquet")).select("patient_id", "exported_at")
    seen = {}
    for patient, at in log.collect():
        seen.setdefault(f"{at:%Y-%m}", set()).add(patient)
    for month in sorted(seen):
        export_log.add_month_sketches(log.where(f"date_format(exported_at, 'yyyy-MM') = '{month}'"), f"{scratch}/sketches")
    found = {(r.first_month, r.last_month): r.n_patients for r in export_log.patients_in_spans(spark.read.parquet(f"{scratch}/sketches")).collect()}
    assert len(found) == len(seen) * (len(seen) + 1) // 2
    for (first, last), n in found.items():
        exact = len(set().union(*(patients for month, patients in seen.items() if first <= month <= last)))
        assert abs(n - exact) <= 0.03 * exact
