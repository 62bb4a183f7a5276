"""Forecasts keep the test year to themselves and beat last year's counts; shifts are found where they were put."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.plans import forecast
from crashlens.sources.tables import read_table
from tests.conftest import duck_for
from tests.rows import frame

_YEAR_BEFORE_SQL = """
WITH counts AS (
  SELECT CNTY_NAME, date_trunc('month', CRASH_TS) AS m, COUNT(*) AS n FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn FROM crash_reports) WHERE rn = 1 GROUP BY 1, 2),
months AS (SELECT DISTINCT CNTY_NAME, (SELECT MAX(m) FROM counts) - to_months(CAST(i AS INTEGER)) AS m FROM counts, range(12) AS r(i))
SELECT SUM(COALESCE(a.n, 0)), SUM(ABS(COALESCE(a.n, 0) - COALESCE(b.n, 0))) FROM months
LEFT JOIN counts a ON a.CNTY_NAME IS NOT DISTINCT FROM months.CNTY_NAME AND a.m = months.m
LEFT JOIN counts b ON b.CNTY_NAME IS NOT DISTINCT FROM months.CNTY_NAME AND b.m = months.m - INTERVAL 12 MONTH
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecasts_beat_the_count_of_a_year_before(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such table set")
    found = jobs.county_crash_forecast(spark, path)
    crashes, of_year_before = duck_for(path).execute(_YEAR_BEFORE_SQL).fetchone()
    error = forecast.forecast_error(found).first()
    assert error["crashes"] == crashes and error["absolute_error"] <= of_year_before
    rows = found.collect()
    assert len(rows) == 24 * len({r["CNTY_NAME"] for r in rows}) and all(0 <= r["forecast_crashes"] < 1e9 for r in rows)


def test_the_test_year_does_not_change_its_forecasts(spark, sf001):
    reports = read_table(spark, sf001, "crash_reports")
    last = reports.agg(F.max("CRASH_TS")).first()[0]
    of_year = F.col("CRASH_TS") >= dt.datetime(last.year - (last.month < 12), last.month % 12 + 1, 1)
    changed = reports.where(~of_year | (F.col("CRASH_ID") % 3 == 0) | (F.col("CRASH_TS") == last))

    def year(table):
        return {(r[0], r[1]): r[3] for r in forecast.county_crash_forecast(table).where("actual_crashes IS NOT NULL").collect()}

    before, after = year(reports), year(changed)
    assert after and all(before[key] == pytest.approx(value) for key, value in after.items())


@pytest.mark.parametrize("days", [[], [0], [0, 40], range(0, 800, 3)])
def test_forecasts_from_short_histories(spark, days):
    rows = [{"CRASH_ID": d, "RPT_VERSION": 1, "CRASH_TS": dt.datetime(2020, 1, 1) + dt.timedelta(days=d)} for d in days]
    found = forecast.county_crash_forecast(frame(spark, "crash_reports", rows)).collect()
    assert len(found) == (24 if days else 0) and all(np.isfinite(r["forecast_crashes"]) for r in found)


def _cheapest(counts: list[int]) -> float:
    def cost(part):
        return 25 - (2 * sum(part) * np.log(sum(part) / len(part)) if sum(part) else 0)

    best = [0.0]
    for end in range(1, len(counts) + 1):
        best.append(min(best[start] + cost(counts[start:end]) for start in range(end)))
    return best[-1]


def test_runs_have_the_least_cost():
    rng = np.random.default_rng(3)
    for levels in ([4, 40], [0, 30, 0], [9]):
        counts = np.concatenate([rng.poisson(level, 20) for level in levels])
        runs = forecast.level_runs(counts)
        cost = sum(25 - (2 * c * np.log(c / (b - a)) if (c := counts[a:b].sum()) else 0) for a, b in runs)
        assert [a for a, _ in runs] == [0, *(b for _, b in runs[:-1])] and cost == pytest.approx(_cheapest(counts.tolist()))
        assert len(runs) == len(levels)


def test_a_planted_shift_is_found(spark):
    monday, rows = dt.datetime(2022, 1, 3), []
    for week in range(40):
        for county, n in (("EVEN", 5), (None, 2 if week < 25 else 20)):
            rows += [(county, monday + dt.timedelta(weeks=week, hours=h)) for h in range(n)]
    rows += [("LATE", monday + dt.timedelta(weeks=40)), ("EVEN", monday - dt.timedelta(days=2))]
    reports = [{"CRASH_ID": i, "RPT_VERSION": 1, "CNTY_NAME": c, "CRASH_TS": t} for i, (c, t) in enumerate(rows)]
    found = forecast.crash_frequency_shifts(frame(spark, "crash_reports", reports)).collect()
    day = [(monday + dt.timedelta(weeks=w)).date() for w in range(40)]
    expected = [("EVEN", day[0], day[39], 200, 5.0, None), (None, day[0], day[24], 50, 2.0, None), (None, day[25], day[39], 300, 20.0, 18.0)]
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, expected))
    assert forecast.crash_frequency_shifts(frame(spark, "crash_reports", [])).isEmpty()
