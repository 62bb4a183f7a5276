"""Daily crash and fatal-crash counts from a stream of crash report submissions.

A report received more than 30 days after its crash is late: it goes to a
side table and is not counted. The other reports feed a table of distinct
(crash date, crash) pairs with a fatal flag; the daily counts are an
aggregation of that table. Both writes are idempotent per micro-batch, so the
counts do not depend on arrival order, batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.utc import utc_date
from crashlens.functions import labels as L
from crashlens.schema import CRASH_REPORTS
from crashlens.streaming.upsert import read_current, read_stored, run_available, stream_folders, upsert_by_key

LATE_AFTER_HOURS = 720
DAY_KEY = ("crash_date", "CRASH_ID")

CRASH_DAYS = T.StructType(
    [
        T.StructField("crash_date", T.DateType(), True),
        T.StructField("CRASH_ID", T.LongType(), True),
        T.StructField("fatal", T.BooleanType(), True),
    ]
)


def is_late(late_after_hours: int = LATE_AFTER_HOURS):
    """Report received more than ``late_after_hours`` after the crash."""
    return F.col("REPORTED_AT") > F.col("CRASH_TS") + F.make_dt_interval(hours=F.lit(late_after_hours))


def reports_stream(
    spark: SparkSession, source: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of the Parquet files in folder ``source`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(CRASH_REPORTS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def daily_counts(crash_days: DataFrame) -> DataFrame:
    """Per crash date: distinct crashes and distinct crashes with a fatal report."""
    return crash_days.groupBy("crash_date").agg(
        F.count(F.lit(1)).alias("crash_count"),
        F.count(F.when(F.col("fatal"), F.lit(1))).alias("fatal_crash_count"),
    )


def crash_reports_stream_daily(
    spark: SparkSession,
    source: str,
    base: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every report available at ``source``; return per-date crash and fatal-crash counts.

    Late rows are written to ``<base>/side`` (one partition per micro-batch,
    overwritten if the batch is replayed).
    """
    folders = stream_folders(base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        late = is_late()
        (
            batch.where(late)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(folders["side"])
        )
        days = batch.where(~late).select(
            utc_date("CRASH_TS").alias("crash_date"),
            "CRASH_ID",
            (F.col("CRASH_SEV_ID") == L.KILLED).alias("fatal"),
        )
        days = days.withColumn("fatal", F.coalesce(F.col("fatal"), F.lit(False)))
        upsert_by_key(days, folders["target"], DAY_KEY, "fatal")

    run_available(reports_stream(spark, source, file_pattern, max_files_per_trigger), apply, folders["checkpoint"])
    crash_days = read_current(spark, folders["target"], CRASH_DAYS, DAY_KEY, "fatal").where(F.col("CRASH_ID").isNotNull())
    return daily_counts(crash_days)


def late_reports(spark: SparkSession, base: str) -> DataFrame:
    """The side table of late reports written by ``crash_reports_stream_daily``."""
    side = T.StructType([*CRASH_REPORTS.fields, T.StructField("batch_id", T.LongType(), True)])
    return read_stored(spark, stream_folders(base)["side"], side)


CRASH_REPORTS_STREAM_DAILY_SQL = """
SELECT CAST(CRASH_TS AS DATE) AS crash_date, COUNT(DISTINCT CRASH_ID) AS crash_count,
       COUNT(DISTINCT CRASH_ID) FILTER (WHERE CRASH_SEV_ID = 'KILLED') AS fatal_crash_count
FROM crash_reports
WHERE NOT (REPORTED_AT > CRASH_TS + INTERVAL 720 HOUR)
GROUP BY 1
"""
