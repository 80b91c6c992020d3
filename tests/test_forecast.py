"""Day-ahead forecasts: complete, better than repeating yesterday, and blind to the day itself and later ones."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_root, duck
from tablescope.functions.parse import parse_date
from tablescope.functions.sql import date_sql, fold_sql
from tablescope.plans.forecast import case_forecast_backtest
from tablescope.sources.tables import MAIN_DATE, read_table

TABLES = ("patient_info", "weather", "search_trend")
COUNTS = f"""
WITH p AS (SELECT min({date_sql('confirmed_date')}) AS date, min({fold_sql('province')}) AS province FROM patient_info GROUP BY patient_id),
c AS (SELECT province, date, count(*) AS n FROM p WHERE date IS NOT NULL AND province IS NOT NULL GROUP BY ALL),
d AS (SELECT province, unnest(generate_series(DATE '2020-01-01', (SELECT max(date) FROM c), INTERVAL 1 DAY))::DATE AS date
      FROM (SELECT DISTINCT province FROM c))
SELECT d.province, d.date, coalesce(a.n, 0), coalesce(b.n, 0)
FROM d LEFT JOIN c a ON a.province = d.province AND a.date = d.date LEFT JOIN c b ON b.province = d.province AND b.date = d.date - 1
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_beat_repeating_yesterday(spark, scale):
    folder = str(data_root() / scale)
    rows = case_forecast_backtest(spark, folder).collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(duck(folder).execute(COUNTS).fetchall())
    assert all(r.forecast >= 0 for r in rows)
    assert sum(abs(r.actual - r.forecast) for r in rows) < 0.9 * sum(abs(r.actual - r.previous) for r in rows)


def test_forecasts_do_not_see_their_day(spark, scratch):
    folder, day = str(data_root() / "sf0.001"), dt.date(2020, 3, 10)
    for name in TABLES:  # what was known on the morning of that day, and one case much later
        table = read_table(spark, folder, name)
        known = table.where(parse_date(MAIN_DATE[name]) < day)
        if name == "patient_info":
            values = {"patient_id": "made up", "confirmed_date": "2020-04-01", "province": known.first().province}
            known = known.union(spark.createDataFrame([tuple(values.get(c) for c in table.columns)], table.schema))
        known.write.parquet(f"{scratch}/{name}.parquet")

    def forecasts(data_dir: str) -> dict:
        rows = case_forecast_backtest(spark, data_dir).where(f"date <= DATE '{day}'").collect()
        return {(r.province, r.date): r.forecast for r in rows}

    whole, known = forecasts(folder), forecasts(scratch)
    assert known and known == {key: whole[key] for key in known}


def test_without_cases_there_is_nothing_to_forecast(spark, scratch):
    for name in TABLES:
        read_table(spark, str(data_root() / "odd"), name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert case_forecast_backtest(spark, scratch).count() == 0
