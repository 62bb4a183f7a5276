"""Crash outcomes broken down by a condition of the crash or of the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.utc import utc_date
from crashlens.functions import labels as L
from crashlens.plans.timeline import current_reports
from crashlens.schema import PERSON_KEY

# Person types that drive the unit.
DRIVER_TYPES: tuple[str, ...] = ("DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE")


def fatal_share_by_weather(reports: DataFrame) -> DataFrame:
    """Per weather condition of the current report (NULL is one group): crashes, fatal crashes, their share."""
    crashes = current_reports(reports, ["WTHR_COND_ID", "CRASH_SEV_ID"])
    counts = crashes.groupBy("WTHR_COND_ID").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(F.col("CRASH_SEV_ID") == L.KILLED, F.lit(1))).alias("fatal_crashes"),
    )
    return counts.withColumn("fatal_share", (F.col("fatal_crashes") / F.col("crashes")).cast("double"))


FATAL_SHARE_BY_WEATHER_SQL = """
SELECT WTHR_COND_ID, COUNT(*) AS crashes, COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS fatal_crashes,
       CAST(COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS DOUBLE) / COUNT(*) AS fatal_share
FROM (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn
                     FROM crash_reports) WHERE rn = 1)
GROUP BY WTHR_COND_ID
"""


def speeding_rate_by_age_band(persons: DataFrame, charges: DataFrame, band_years: int = 10) -> DataFrame:
    """Per driver age band: distinct drivers, those cited for speeding, and their share.

    Drivers are distinct person keys whose type is a driver type (copies count
    once); ``age_band`` is the age rounded down to ``band_years`` (NULL when
    the age is missing). A driver is cited when a charge on the same person
    key contains ``SPEED``.
    """
    band = (F.floor(F.col("PRSN_AGE") / F.lit(band_years)) * F.lit(band_years)).cast("int")
    drivers = persons.where(F.col("PRSN_TYPE_ID").isin(*DRIVER_TYPES)).select(*PERSON_KEY, band.alias("age_band")).distinct()
    cited = (
        charges.where(L.is_speeding_charge())
        .select(*PERSON_KEY)
        .distinct()
        .withColumn("_cited", F.lit(1))
    )
    joined = drivers.join(cited, list(PERSON_KEY), "left")
    counts = joined.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("drivers"), F.count("_cited").alias("speeding_drivers")
    )
    return counts.withColumn("speeding_share", (F.col("speeding_drivers") / F.col("drivers")).cast("double"))


SPEEDING_RATE_BY_AGE_BAND_SQL = """
WITH d AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, CAST(FLOOR(PRSN_AGE / 10) * 10 AS INTEGER) AS age_band
           FROM crash_persons WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')),
s AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR FROM unit_charges WHERE CHARGE LIKE '%SPEED%')
SELECT age_band, COUNT(*) AS drivers, COUNT(s.CRASH_ID) AS speeding_drivers,
       CAST(COUNT(s.CRASH_ID) AS DOUBLE) / COUNT(*) AS speeding_share
FROM d LEFT JOIN s ON d.CRASH_ID = s.CRASH_ID AND d.UNIT_NBR = s.UNIT_NBR AND d.PRSN_NBR = s.PRSN_NBR
GROUP BY age_band
"""


# Crash severity label of a crash whose worst injury was incapacitating.
SERIOUS_INJURY = "INCAPACITATING INJURY"


def crash_severity_trend_by_county(reports: DataFrame) -> DataFrame:
    """Per county and UTC crash year of the current report: crashes, fatal crashes, serious-injury
    crashes and the share of crashes that were fatal or serious (NULL county is one group)."""
    crashes = current_reports(reports, ["CNTY_NAME", "CRASH_TS", "CRASH_SEV_ID"])
    severity = F.col("CRASH_SEV_ID")
    counts = crashes.groupBy("CNTY_NAME", F.year(utc_date("CRASH_TS")).alias("crash_year")).agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(severity == L.KILLED, F.lit(1))).alias("fatal_crashes"),
        F.count(F.when(severity == SERIOUS_INJURY, F.lit(1))).alias("serious_crashes"),
    )
    share = (F.col("fatal_crashes") + F.col("serious_crashes")) / F.col("crashes")
    return counts.withColumn("severe_share", share.cast("double"))


CRASH_SEVERITY_TREND_BY_COUNTY_SQL = """
SELECT CNTY_NAME, CAST(year(CRASH_TS) AS INTEGER) AS crash_year, COUNT(*) AS crashes,
       COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS fatal_crashes,
       COUNT(*) FILTER (WHERE CRASH_SEV_ID = 'INCAPACITATING INJURY') AS serious_crashes,
       CAST(COUNT(*) FILTER (WHERE CRASH_SEV_ID IN ('KILLED', 'INCAPACITATING INJURY')) AS DOUBLE) / COUNT(*) AS severe_share
FROM (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) AS rn
                     FROM crash_reports) WHERE rn = 1)
GROUP BY 1, 2
"""
