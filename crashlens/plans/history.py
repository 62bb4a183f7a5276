"""How the records of units, vehicles and deaths change over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.utc import utc_date
from crashlens.operators import latest_per_key
from crashlens.plans.timeline import current_reports
from crashlens.schema import UNIT_KEY

KEY = list(UNIT_KEY)
NO_MAKE = ("", "NA", "UNKNOWN")
MICROS_PER_DAY = 86_400_000_000


def vin_history(units: DataFrame, reports: DataFrame) -> DataFrame:
    """Per VIN, its current units in order of crash time, and how many different makes they name.

    A ``make_count`` above 1 marks a vehicle with inconsistent makes. Rows are
    numbered within a VIN and day and moved up by the VIN's rows of earlier
    days, so a placeholder VIN on very many units doesn't meet in one task.
    """
    current = latest_per_key(units.select(*KEY, "REPORTED_AT", "VIN", "VEH_MAKE_ID"), KEY, "REPORTED_AT")
    label = F.upper(F.regexp_replace("VEH_MAKE_ID", f"^{L.WHITE_SPACE}+|{L.WHITE_SPACE}+$", ""))
    named = current.where(F.col("VIN").isNotNull()).select(*KEY, "VIN", F.when(~label.isin(*NO_MAKE), label).alias("make"))
    times = current_reports(reports, ["CRASH_TS"]).select("CRASH_ID", F.col("CRASH_TS").alias("crash_ts"))
    last_day = F.lit("9999-12-31").cast("date")
    rows = named.join(times, "CRASH_ID", "left").withColumn("day", F.coalesce(utc_date("crash_ts"), last_day))

    days = rows.groupBy("VIN", "day").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("VIN").orderBy("day")) - F.col("n")
    makes = rows.select("VIN", "make").distinct().groupBy("VIN").agg(F.count("make").alias("make_count"))
    offsets = days.select("VIN", "day", earlier.alias("earlier")).join(makes, "VIN")

    within = Window.partitionBy("VIN", "day").orderBy(F.col("crash_ts").asc_nulls_last(), *KEY)
    numbered = rows.withColumn("place", F.row_number().over(within)).join(offsets, ["VIN", "day"])
    number = (F.col("earlier") + F.col("place")).cast("int").alias("sequence_nbr")
    return numbered.select("VIN", number, "crash_ts", *KEY, "make", "make_count")


VIN_HISTORY_SQL = r"""
WITH named AS (
  SELECT *, upper(regexp_replace(VEH_MAKE_ID, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS label
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY REPORTED_AT DESC) AS rn FROM crash_units)
  WHERE rn = 1 AND VIN IS NOT NULL),
placed AS (
  SELECT u.VIN, r.CRASH_TS AS crash_ts, u.CRASH_ID, u.UNIT_NBR,
         CASE WHEN label NOT IN ('', 'NA', 'UNKNOWN') THEN label END AS make
  FROM named u LEFT JOIN (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn FROM crash_reports)
    WHERE rn = 1) r ON u.CRASH_ID = r.CRASH_ID)
SELECT VIN, CAST(ROW_NUMBER() OVER (PARTITION BY VIN ORDER BY crash_ts NULLS LAST, CRASH_ID, UNIT_NBR) AS INTEGER) AS sequence_nbr,
       crash_ts, CRASH_ID, UNIT_NBR, make, COUNT(DISTINCT make) OVER (PARTITION BY VIN) AS make_count
FROM placed
"""


def crash_units_history(units: DataFrame) -> DataFrame:
    """Every received version of each unit, numbered, with the time at which the next one replaced it.

    A version holds from ``REPORTED_AT`` to before ``valid_to``, which is NULL
    for the current one. To add rows to a stored history, union its unit
    columns with them and apply this again: copies collapse, and versions that
    arrive late correct their neighbours.
    """
    by_time = Window.partitionBy(*KEY).orderBy("REPORTED_AT")
    return units.distinct().select(
        *units.columns, F.row_number().over(by_time).alias("version_nbr"), F.lead("REPORTED_AT").over(by_time).alias("valid_to")
    )


CRASH_UNITS_HISTORY_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version_nbr, LEAD(REPORTED_AT) OVER w AS valid_to
FROM (SELECT DISTINCT * FROM crash_units)
WINDOW w AS (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY REPORTED_AT)
"""


def death_count_development(units: DataFrame, reports: DataFrame, lags: Sequence[int] = (30, 90, 180, 365)) -> DataFrame:
    """Per crash month and lag in days: the deaths known that long after the crash, and those known now.

    A unit counts with its latest version received by then. Corrections may
    lower a count, so ``known_share`` can exceed 1; it is NULL without deaths.
    """
    crashes = current_reports(reports, ["CRASH_TS"]).select(
        "CRASH_ID", F.trunc(utc_date("CRASH_TS"), "month").alias("crash_month"), F.unix_micros("CRASH_TS").alias("crashed")
    )
    versions = units.select(*KEY, "REPORTED_AT", "DEATH_CNT")
    version = F.struct("REPORTED_AT", "DEATH_CNT")
    age = F.unix_micros("REPORTED_AT") - F.col("crashed")
    known = [F.max(F.when(age <= lag * MICROS_PER_DAY, version)).alias(f"by_{lag}") for lag in lags]
    per_unit = crashes.join(versions, "CRASH_ID", "left").groupBy("crash_month", *KEY).agg(F.max(version).alias("final"), *known)

    def deaths(column: str) -> Column:
        return F.coalesce(F.sum(f"{column}.DEATH_CNT"), F.lit(0)).cast("bigint")

    by_lag = [F.struct(F.lit(lag).alias("lag_days"), deaths(f"by_{lag}").alias("deaths_known")) for lag in lags]
    per_month = per_unit.groupBy("crash_month").agg(F.array(*by_lag).alias("lags"), deaths("final").alias("deaths_final"))
    share = F.when(F.col("deaths_final") != 0, F.col("deaths_known") / F.col("deaths_final")).alias("known_share")
    return per_month.select("crash_month", "deaths_final", F.inline("lags")).select(
        "crash_month", "lag_days", "deaths_known", "deaths_final", share
    )


DEATH_COUNT_DEVELOPMENT_SQL = """
WITH crashes AS (
  SELECT CRASH_ID, CRASH_TS FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn FROM crash_reports) WHERE rn = 1),
lags AS (SELECT unnest([30, 90, 180, 365, NULL]) AS lag_days),
latest AS (
  SELECT l.lag_days, c.CRASH_ID, c.CRASH_TS, u.DEATH_CNT,
         ROW_NUMBER() OVER (PARTITION BY l.lag_days, c.CRASH_ID, u.UNIT_NBR ORDER BY u.REPORTED_AT DESC) AS rn
  FROM crashes c CROSS JOIN lags l LEFT JOIN crash_units u
    ON u.CRASH_ID = c.CRASH_ID AND (l.lag_days IS NULL OR u.REPORTED_AT <= c.CRASH_TS + to_days(CAST(l.lag_days AS INTEGER)))),
sums AS (
  SELECT CAST(date_trunc('month', CRASH_TS) AS DATE) AS crash_month, lag_days, CAST(COALESCE(SUM(DEATH_CNT), 0) AS BIGINT) AS deaths
  FROM latest WHERE rn = 1 GROUP BY 1, 2)
SELECT k.crash_month, k.lag_days, k.deaths AS deaths_known, f.deaths AS deaths_final,
       CASE WHEN f.deaths <> 0 THEN k.deaths / CAST(f.deaths AS DOUBLE) END AS known_share
FROM sums k JOIN sums f ON k.crash_month = f.crash_month AND k.lag_days IS NOT NULL AND f.lag_days IS NULL
"""
