"""One alert for each crash in which unit records or crash reports, read as two streams, show a death."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.streaming.reports import reports_stream
from crashlens.streaming.units import units_stream
from crashlens.streaming.upsert import read_stored, run_available, stream_folders

ALERTS = "CRASH_ID long, unit_fatal_at timestamp, report_fatal_at timestamp"


def _earliest(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("CRASH_ID").agg(*[F.min(c).alias(c) for c in ("unit_fatal_at", "report_fatal_at")])


def fatal_crash_alerts_stream(
    spark: SparkSession, units_source: str, reports_source: str, base: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Apply all records available at both sources; return when each fatal crash was first known to be one.

    Both streams share one checkpoint below ``base``. Every batch adds its earliest times
    to the stored table, and a reader takes the earliest of all. So the order of the records, the cut into
    batches and a batch that is run again after a stop make no difference. An alert is never withdrawn.
    """
    folders = stream_folders(base)
    never = F.lit(None).cast("timestamp")
    units = units_stream(spark, units_source, max_files_per_trigger=max_files_per_trigger).where(F.col("DEATH_CNT") > 0)
    reports = reports_stream(spark, reports_source, max_files_per_trigger=max_files_per_trigger).where(F.col("CRASH_SEV_ID") == L.KILLED)
    fatal = units.select("CRASH_ID", F.col("REPORTED_AT").alias("unit_fatal_at"), never.alias("report_fatal_at")).unionByName(
        reports.select("CRASH_ID", never.alias("unit_fatal_at"), F.col("REPORTED_AT").alias("report_fatal_at"))
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        _earliest(batch).write.mode("append").parquet(folders["target"])

    run_available(fatal, add, folders["checkpoint"])
    alerts = _earliest(read_stored(spark, folders["target"], ALERTS))
    return alerts.select("CRASH_ID", F.least("unit_fatal_at", "report_fatal_at").alias("first_fatal_at"), "unit_fatal_at", "report_fatal_at")


FATAL_CRASH_ALERTS_STREAM_SQL = """
SELECT CRASH_ID, LEAST(MIN(unit_at), MIN(report_at)) AS first_fatal_at, MIN(unit_at) AS unit_fatal_at, MIN(report_at) AS report_fatal_at
FROM (SELECT CRASH_ID, REPORTED_AT AS unit_at, NULL AS report_at FROM crash_units WHERE DEATH_CNT > 0
      UNION ALL SELECT CRASH_ID, NULL, REPORTED_AT FROM crash_reports WHERE CRASH_SEV_ID = 'KILLED')
GROUP BY CRASH_ID
"""
