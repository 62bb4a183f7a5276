"""Monthly crashes of each county: forecasts for a year ahead, and lasting shifts of their frequency."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.utc import utc_date
from crashlens.operators.joins import join_null_safe
from crashlens.plans.timeline import current_reports

YEARLY_WEIGHT = 0.7
OWN_SEASON = 0.3
RUN_COST = 25.0


def county_crash_forecast(reports: DataFrame) -> DataFrame:
    """Crashes of each county in the latest 12 months and the next 12, with forecasts from before either year.

    A forecast starts from the county's counts in the same month of earlier years, each year counting
    0.7 times as much as the next. Single months of a county vary by chance, so it leans to 70 % on the
    county's level spread over the year as in the whole state.
    """
    month = F.months_between(F.trunc(utc_date("CRASH_TS"), "month"), F.lit("1970-01-01").cast("date")).cast("int")
    crashes = current_reports(reports, ["CNTY_NAME", "CRASH_TS"]).select("CNTY_NAME", month.alias("month"))
    counts = crashes.groupBy("CNTY_NAME", "month").agg(F.count("*").alias("actual_crashes"))
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    if first is None:
        first = last = 0

    def weights(start: int, target: int) -> float:
        return sum(YEARLY_WEIGHT**back for back in range(1, (target - first) // 12 + 1) if target - 12 * back < start)

    starts = (last - 11, last + 1)
    targets = [(start, target, float(weights(start, target))) for start in starts for target in range(start, start + 12)]
    calendar = F.array(*[F.struct(F.lit(s).alias("start"), F.lit(t).alias("target"), F.lit(w).alias("weight")) for s, t, w in targets])
    rows = counts.select("CNTY_NAME").distinct().select("CNTY_NAME", F.inline(calendar))

    start = F.explode(F.array(*map(F.lit, starts))).alias("start")
    past = counts.select("*", start).where("month < start").withColumn("target", F.expr("start + pmod(month - start, 12)"))
    weighted = F.col("actual_crashes") * F.pow(F.lit(YEARLY_WEIGHT), (F.col("target") - F.col("month")) / 12)
    sums = past.groupBy("CNTY_NAME", "start", "target").agg(F.sum(weighted).alias("past"))

    of_year, of_month = Window.partitionBy("CNTY_NAME", "start"), Window.partitionBy("start", "target")
    level = F.coalesce(F.try_divide(F.sum("past").over(of_year), F.sum("weight").over(of_year)), F.lit(0.0))
    known = join_null_safe(rows, sums, ["CNTY_NAME", "start", "target"], "left").na.fill(0.0, ["past"]).withColumn("level", level)
    own = known.withColumn("own", F.coalesce(F.try_divide("past", "weight"), "level"))
    season = F.coalesce(F.try_divide(F.sum("own").over(of_month), F.sum("level").over(of_month)), F.lit(1.0))
    forecast = OWN_SEASON * F.col("own") + (1 - OWN_SEASON) * F.col("level") * season

    found = own.select("CNTY_NAME", F.col("target").alias("month"), forecast.alias("forecast_crashes"))
    compared = join_null_safe(found, counts, ["CNTY_NAME", "month"], "left")
    actual = F.when(F.col("month") <= last, F.coalesce("actual_crashes", F.lit(0))).cast("long")
    crash_month = F.add_months(F.lit("1970-01-01").cast("date"), F.col("month"))
    return compared.select("CNTY_NAME", crash_month.alias("crash_month"), actual.alias("actual_crashes"), "forecast_crashes")


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """One row for the test year: its crashes, and how far the forecasts were off in all, ``absolute_error``."""
    off = F.abs(F.col("forecast_crashes") - F.col("actual_crashes"))
    return forecasts.where("actual_crashes IS NOT NULL").agg(F.sum("actual_crashes").alias("crashes"), F.sum(off).alias("absolute_error"))


def level_runs(counts: np.ndarray, run_cost: float = RUN_COST) -> list[tuple[int, int]]:
    """Cut a series of counts into runs (first, after last) at the least total cost.

    A run of w weeks with c events costs ``run_cost - 2 c ln(c / w)``: the less, the better one
    constant level explains it. The best cut up to each week extends the best cut up to an earlier one.
    """
    before = np.concatenate(([0], np.cumsum(counts)))
    best, cut = np.zeros(len(before)), np.zeros(len(before), dtype=int)
    for end in range(1, len(before)):
        events, weeks = before[end] - before[:end], end - np.arange(end)
        costs = best[:end] + run_cost - 2 * events * np.log(np.maximum(events, 1) / weeks)
        cut[end] = np.argmin(costs)
        best[end] = costs[cut[end]]
    runs, end = [], len(counts)
    while end:
        runs.append((int(cut[end]), end))
        end = int(cut[end])
    return runs[::-1]


def crash_frequency_shifts(reports: DataFrame) -> DataFrame:
    """Runs of weeks in which a county's crashes kept their level, with the change from the run before.

    Only whole weeks between the first and the last crash of all counties count. A county's series has one
    number for each of them, however many crashes there are.
    """
    dated = current_reports(reports, ["CNTY_NAME", "CRASH_TS"]).select("CNTY_NAME", F.unix_date(utc_date("CRASH_TS")).alias("day"))
    first, last = dated.agg(F.min("day"), F.max("day")).first()
    # Day 4 of the count from 1970-01-01 is a Monday.
    start, end = (0, 0) if first is None else (-(-(first - 4) // 7), (last + 1 - 4) // 7)
    weeks = dated.select("CNTY_NAME", F.floor((F.col("day") - 4) / 7).cast("int").alias("week")).where(F.col("week").between(start, end - 1))
    counts = weeks.groupBy("CNTY_NAME", "week").agg(F.count("*").alias("crashes"))

    def monday(week: int) -> dt.date:
        return dt.date(1970, 1, 5) + dt.timedelta(weeks=start + week)

    def shifts(county: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(end - start, dtype=np.int64)
        series[county["week"] - start] = county["crashes"]
        rows = [(county["CNTY_NAME"].iloc[0], monday(a), monday(b - 1), int(series[a:b].sum()), float(series[a:b].mean())) for a, b in level_runs(series)]
        found = pd.DataFrame(rows, columns=["CNTY_NAME", "first_week", "last_week", "crashes", "weekly_crashes"])
        return found.assign(change=found["weekly_crashes"].diff())

    schema = "CNTY_NAME string, first_week date, last_week date, crashes long, weekly_crashes double, change double"
    return counts.groupBy("CNTY_NAME").applyInPandas(shifts, schema)
