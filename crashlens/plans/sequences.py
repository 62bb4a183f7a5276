"""Records put in order of time across tables: what was known at a report, and crashes that follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.utc import utc_date
from crashlens.plans.timeline import current_reports
from crashlens.schema import UNIT_KEY

KEY = list(UNIT_KEY)


def units_known_at_report(reports: DataFrame, units: DataFrame) -> DataFrame:
    """For each report version, the latest version of each of the crash's units that had been received by then.

    The versions of a unit and the reports of its crash are merged in order of time, and every
    report takes the last version before it, or at the same instant. So no report is paired with every version.
    """
    versions = units.select(*KEY, "REPORTED_AT", "TOT_INJRY_CNT", "DEATH_CNT").dropDuplicates([*KEY, "REPORTED_AT"])
    submitted = reports.select("CRASH_ID", "RPT_VERSION", "REPORTED_AT", "CRASH_SEV_ID").dropDuplicates(["CRASH_ID", "RPT_VERSION"])
    last_at = versions.groupBy(*KEY).agg(F.max("REPORTED_AT").alias("last_at"))
    report = F.struct("RPT_VERSION", "CRASH_SEV_ID", "last_at").alias("report")
    asked = submitted.join(last_at, "CRASH_ID").select(*KEY, F.col("REPORTED_AT").alias("at"), report)
    received = versions.select(*KEY, F.col("REPORTED_AT").alias("at"), F.struct(F.col("REPORTED_AT").alias("unit_at"), "TOT_INJRY_CNT", "DEATH_CNT").alias("unit"))
    merged = received.unionByName(asked, allowMissingColumns=True)
    by_time = Window.partitionBy(*KEY).orderBy("at", F.col("report").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = merged.withColumn("unit", F.last("unit", ignorenulls=True).over(by_time)).where("report IS NOT NULL AND unit IS NOT NULL")
    return known.select(
        "CRASH_ID",
        "report.RPT_VERSION",
        "UNIT_NBR",
        F.col("at").alias("report_at"),
        "unit.unit_at",
        "report.CRASH_SEV_ID",
        "unit.TOT_INJRY_CNT",
        "unit.DEATH_CNT",
        (F.col("unit.unit_at") == F.col("report.last_at")).alias("is_latest"),
    )


UNITS_KNOWN_AT_REPORT_SQL = """
SELECT r.CRASH_ID, r.RPT_VERSION, u.UNIT_NBR, r.REPORTED_AT AS report_at, u.REPORTED_AT AS unit_at, r.CRASH_SEV_ID,
       u.TOT_INJRY_CNT, u.DEATH_CNT, u.valid_to IS NULL AS is_latest
FROM (SELECT DISTINCT CRASH_ID, RPT_VERSION, REPORTED_AT, CRASH_SEV_ID FROM crash_reports) r
JOIN (SELECT *, LEAD(REPORTED_AT) OVER (PARTITION BY CRASH_ID, UNIT_NBR ORDER BY REPORTED_AT) AS valid_to
      FROM (SELECT DISTINCT CRASH_ID, UNIT_NBR, REPORTED_AT, TOT_INJRY_CNT, DEATH_CNT FROM crash_units)) u
  ON r.CRASH_ID = u.CRASH_ID AND u.REPORTED_AT <= r.REPORTED_AT AND (u.valid_to IS NULL OR u.valid_to > r.REPORTED_AT)
"""


def crash_series(reports: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Crashes of a county that each follow the one before by ``gap_minutes`` at most, in series of two or more.

    Crashes are put in order within a county and day. What reaches over midnight, such as the time of the last crash
    and the place where the running series began, is worked out on one row for each day. So neither
    a county with most of the crashes nor an endless series is handled by one task.
    """
    crashes = current_reports(reports, ["CNTY_NAME", "CRASH_TS"]).where(F.col("CNTY_NAME").isNotNull())
    crashes = crashes.select("CRASH_ID", "CNTY_NAME", "CRASH_TS", utc_date("CRASH_TS").alias("day"))
    day = ["CNTY_NAME", "day"]
    in_day = Window.partitionBy(*day).orderBy("CRASH_TS", "CRASH_ID")
    county = Window.partitionBy("CNTY_NAME").orderBy("day")
    earlier_days = county.rowsBetween(Window.unboundedPreceding, -1)

    days = crashes.groupBy(*day).agg(F.max("CRASH_TS").alias("last_ts"), F.count("*").alias("n"))
    days = days.select(*day, F.lag("last_ts").over(county).alias("day_before"), F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("earlier"))
    since = F.unix_micros("CRASH_TS") - F.unix_micros("previous")
    placed = (
        crashes.withColumn("in_day", F.row_number().over(in_day))
        .withColumn("before", F.lag("CRASH_TS").over(in_day))
        .join(days, day)
        .withColumn("previous", F.coalesce("before", "day_before"))
        .withColumn("place", F.col("earlier") + F.col("in_day"))
        .withColumn("start", F.when(F.col("previous").isNull() | (since > gap_minutes * 60_000_000), F.struct("place", "CRASH_TS")))
    )

    starts = placed.groupBy(*day).agg(F.min("start.place").alias("first"), F.max("start").alias("last"), F.max("place").alias("end"))
    later_days = Window.partitionBy("CNTY_NAME").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    end = F.max("end").over(Window.partitionBy("CNTY_NAME")) + 1
    carried = starts.select(
        *day,
        F.last("last", ignorenulls=True).over(earlier_days).alias("running"),
        F.coalesce(F.min("first").over(later_days), end).alias("next_day"),
    )
    back = Window.partitionBy(*day).orderBy(F.desc("CRASH_TS"), F.desc("CRASH_ID")).rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, 0)
    found = (
        placed.withColumn("own", F.last("start", ignorenulls=True).over(so_far))
        .withColumn("next_own", F.min("start.place").over(back))
        .join(carried, day)
        .withColumn("begin", F.coalesce("own", "running"))
        .withColumn("series_crashes", F.coalesce("next_own", "next_day") - F.col("begin.place"))
    )
    return found.where("series_crashes > 1").select(
        "CRASH_ID",
        "CNTY_NAME",
        "CRASH_TS",
        F.col("begin.CRASH_TS").alias("series_start"),
        (F.col("place") - F.col("begin.place") + 1).cast("int").alias("sequence_nbr"),
        "series_crashes",
        F.when(F.col("start").isNull(), since / 60_000_000).alias("minutes_since_previous"),
    )


CRASH_SERIES_SQL = """
WITH crashes AS (
  SELECT CRASH_ID, CNTY_NAME, CRASH_TS, (epoch_us(CRASH_TS) - epoch_us(LAG(CRASH_TS) OVER w)) / 60000000.0 AS since
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn FROM crash_reports)
  WHERE rn = 1 AND CNTY_NAME IS NOT NULL WINDOW w AS (PARTITION BY CNTY_NAME ORDER BY CRASH_TS, CRASH_ID)),
numbered AS (
  SELECT *, SUM(CASE WHEN since <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY CNTY_NAME ORDER BY CRASH_TS, CRASH_ID) AS series FROM crashes)
SELECT CRASH_ID, CNTY_NAME, CRASH_TS, MIN(CRASH_TS) OVER s AS series_start,
       CAST(ROW_NUMBER() OVER (PARTITION BY CNTY_NAME, series ORDER BY CRASH_TS, CRASH_ID) AS INTEGER) AS sequence_nbr,
       COUNT(*) OVER s AS series_crashes, CAST(CASE WHEN since <= 30 THEN since END AS DOUBLE) AS minutes_since_previous
FROM numbered WINDOW s AS (PARTITION BY CNTY_NAME, series) QUALIFY COUNT(*) OVER s > 1
"""
