"""Time-based views of crashes: hourly windows, rolling sums, report delays,
monthly county counts and severity amendments.

Crash time and county come from each crash's current report (highest
``RPT_VERSION``); all calendar arithmetic is in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.utc import utc_date, utc_hour
from crashlens.functions import labels as L
from crashlens.operators import latest_per_key
from crashlens.operators.joins import join_null_safe
from crashlens.operators.quantiles import exact_quantile_disc
from crashlens.plans.quality import killed_person_keys
from crashlens.schema import UNIT_KEY

HOURS_30_DAYS = 720.0

_CURRENT_REPORTS_SQL = """
SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn
               FROM crash_reports) WHERE rn = 1
"""


def current_reports(reports: DataFrame, columns: list[str]) -> DataFrame:
    """Per crash, ``columns`` of its highest-version report."""
    keep = ["CRASH_ID", "RPT_VERSION", *[c for c in columns if c not in ("CRASH_ID", "RPT_VERSION")]]
    return latest_per_key(reports.select(*keep), ["CRASH_ID"], "RPT_VERSION")


def crash_counts_by_hour_window(reports: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per tumbling one-hour window of crash time.

    The current-report table has one row per crash, so plain counts are
    distinct-crash counts.
    """
    crashes = current_reports(reports, ["CRASH_TS", "CRASH_SEV_ID"])
    windowed = crashes.groupBy(F.window("CRASH_TS", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(F.col("CRASH_SEV_ID") == L.KILLED, F.lit(1))).alias("fatal_crashes"),
    )
    return windowed.select(F.col("w.start").alias("window_start"), "crashes", "fatal_crashes")


CRASH_COUNTS_BY_HOUR_WINDOW_SQL = f"""
SELECT date_trunc('hour', CRASH_TS) AS window_start, COUNT(DISTINCT CRASH_ID) AS crashes,
       COUNT(DISTINCT CRASH_ID) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS fatal_crashes
FROM ({_CURRENT_REPORTS_SQL}) GROUP BY 1
"""


def rolling_7day_killed(reports: DataFrame, persons: DataFrame, days: int = 7) -> DataFrame:
    """Killed persons per crash date and over the trailing ``days`` days, every date included.

    Killed persons are counted per crash before meeting the crash dates, so
    a crash with very many victims is one row in that join. Each day's count
    is sent to itself and the following ``days - 1`` days
    and summed there, so the trailing sum is an aggregation rather than an
    ordered window over one partition. The calendar spans the earliest to the
    latest date of any reported crash.
    """
    dated = current_reports(reports, ["CRASH_TS"]).select("CRASH_ID", utc_date("CRASH_TS").alias("crash_date"))
    killed = killed_person_keys(persons).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("killed"))
    per_day = killed.join(dated, "CRASH_ID", "inner").groupBy("crash_date").agg(F.sum("killed").alias("killed_day"))
    spread = per_day.select(
        F.explode(F.sequence(F.col("crash_date"), F.date_add("crash_date", days - 1))).alias("crash_date"),
        "killed_day",
    )
    trailing = spread.groupBy("crash_date").agg(F.sum("killed_day").alias("killed_7d"))
    span = dated.agg(F.min("crash_date").alias("first"), F.max("crash_date").alias("last"))
    calendar = span.where(F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("crash_date"))
    return (
        calendar.join(per_day, "crash_date", "left")
        .join(trailing, "crash_date", "left")
        .select(
            "crash_date",
            F.coalesce("killed_day", F.lit(0)).cast("bigint").alias("killed_day"),
            F.coalesce("killed_7d", F.lit(0)).cast("bigint").alias("killed_7d"),
        )
    )


ROLLING_7DAY_KILLED_SQL = f"""
WITH dated AS (SELECT CRASH_ID, CAST(CRASH_TS AS DATE) AS crash_date FROM ({_CURRENT_REPORTS_SQL})),
killed AS (SELECT k.CRASH_ID, d.crash_date FROM
             (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') k
           JOIN dated d ON k.CRASH_ID = d.CRASH_ID),
cal AS (SELECT CAST(unnest(generate_series(MIN(crash_date), MAX(crash_date), INTERVAL 1 DAY)) AS DATE) AS crash_date FROM dated),
per_day AS (SELECT crash_date, COUNT(*) AS n FROM killed GROUP BY crash_date)
SELECT c.crash_date,
       CAST(COALESCE((SELECT n FROM per_day p WHERE p.crash_date = c.crash_date), 0) AS BIGINT) AS killed_day,
       CAST(COALESCE((SELECT SUM(n) FROM per_day p WHERE p.crash_date BETWEEN c.crash_date - 6 AND c.crash_date), 0) AS BIGINT) AS killed_7d
FROM cal c
"""


def first_report_delays(reports: DataFrame) -> DataFrame:
    """Per crash with a version-1 report: its county and the delay from crash to receipt in hours."""
    first = reports.where(F.col("RPT_VERSION") == 1).select("CRASH_ID", "CNTY_NAME", "CRASH_TS", "REPORTED_AT")
    first = first.dropDuplicates(["CRASH_ID"])
    micros = F.unix_micros("REPORTED_AT") - F.unix_micros("CRASH_TS")
    return first.select("CRASH_ID", "CNTY_NAME", (micros / F.lit(3_600_000_000.0)).alias("delay_hours"))


def report_delay_by_county(reports: DataFrame, late_hours: float = HOURS_30_DAYS) -> DataFrame:
    """Per county: first reports, exact lower-median delay in hours and share arriving after ``late_hours``."""
    delays = first_report_delays(reports)
    summary = delays.groupBy("CNTY_NAME").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(F.when(F.col("delay_hours") > late_hours, 1.0).otherwise(0.0)).alias("late_share"),
    )
    median = exact_quantile_disc(delays, ["CNTY_NAME"], "delay_hours", 0.5, "median_delay_hours")
    joined = join_null_safe(summary, median.drop("n"), ["CNTY_NAME"], "left")
    return joined.select(
        "CNTY_NAME",
        F.col("reports").cast("bigint").alias("reports"),
        F.col("median_delay_hours").cast("double").alias("median_delay_hours"),
        F.col("late_share").cast("double").alias("late_share"),
    )


_FIRST_DELAYS_SQL = """
SELECT DISTINCT CRASH_ID, CNTY_NAME, (epoch_us(REPORTED_AT) - epoch_us(CRASH_TS)) / 3600000000.0 AS delay_hours
FROM crash_reports WHERE RPT_VERSION = 1
"""

REPORT_DELAY_BY_COUNTY_SQL = f"""
SELECT CNTY_NAME, COUNT(*) AS reports,
       CAST(quantile_disc(delay_hours, 0.5) AS DOUBLE) AS median_delay_hours,
       AVG(CASE WHEN delay_hours > 720 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM ({_FIRST_DELAYS_SQL}) GROUP BY CNTY_NAME
"""


def fatal_crashes_by_county_month(reports: DataFrame, persons: DataFrame) -> DataFrame:
    """Fatal crashes and distinct killed persons per county and UTC crash month."""
    crashes = current_reports(reports, ["CNTY_NAME", "CRASH_TS"]).select(
        "CRASH_ID", "CNTY_NAME", F.trunc(utc_date("CRASH_TS"), "month").alias("crash_month")
    )
    killed = killed_person_keys(persons).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("killed"))
    joined = crashes.join(killed, "CRASH_ID", "inner")
    return joined.groupBy("CNTY_NAME", "crash_month").agg(
        F.count(F.lit(1)).alias("fatal_crashes"), F.sum("killed").cast("bigint").alias("killed_persons")
    )


FATAL_CRASHES_BY_COUNTY_MONTH_SQL = f"""
SELECT r.CNTY_NAME, CAST(date_trunc('month', r.CRASH_TS) AS DATE) AS crash_month,
       COUNT(DISTINCT r.CRASH_ID) AS fatal_crashes, COUNT(*) AS killed_persons
FROM ({_CURRENT_REPORTS_SQL}) r
JOIN (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM crash_persons WHERE PRSN_INJRY_SEV_ID = 'KILLED') k
  ON r.CRASH_ID = k.CRASH_ID
GROUP BY 1, 2
"""


def alcohol_crashes_by_hour(units: DataFrame, reports: DataFrame) -> DataFrame:
    """Alcohol-related current units and their distinct crashes per UTC hour of crash time.

    Units are counted per crash before the join with report times, so each
    crash meets its hour once and no distinct aggregation is needed.
    """
    key = list(UNIT_KEY)
    current = latest_per_key(
        units.select(*key, "REPORTED_AT", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"), key, "REPORTED_AT"
    )
    per_crash = current.where(L.has_alcohol_factor()).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("units"))
    hours = current_reports(reports, ["CRASH_TS"]).select("CRASH_ID", utc_hour("CRASH_TS").alias("crash_hour"))
    joined = per_crash.join(hours, "CRASH_ID", "inner")
    return joined.groupBy("crash_hour").agg(
        F.sum("units").cast("bigint").alias("alcohol_units"), F.count(F.lit(1)).alias("alcohol_crashes")
    )


ALCOHOL_CRASHES_BY_HOUR_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY REPORTED_AT DESC) AS rn
                            FROM crash_units) WHERE rn = 1)
SELECT CAST(hour(r.CRASH_TS) AS INTEGER) AS crash_hour, COUNT(*) AS alcohol_units, COUNT(DISTINCT u.CRASH_ID) AS alcohol_crashes
FROM cur u JOIN ({_CURRENT_REPORTS_SQL}) r ON u.CRASH_ID = r.CRASH_ID
WHERE u.CONTRIB_FACTR_1_ID IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')
   OR u.CONTRIB_FACTR_2_ID IN ('HAD BEEN DRINKING', 'UNDER INFLUENCE - ALCOHOL')
GROUP BY 1
"""
