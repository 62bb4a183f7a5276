"""Keep the current-version units table up to date from a stream of unit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import CRASH_UNITS, UNIT_KEY
from crashlens.streaming.upsert import read_current, run_available, stream_folders, upsert_by_key


def units_stream(
    spark: SparkSession, source: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of the Parquet files in folder ``source`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(CRASH_UNITS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def crash_units_stream_upsert(
    spark: SparkSession,
    source: str,
    base: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply all unit records available at ``source`` to the current units table under ``base``.

    Per unit key the row with the greatest ``REPORTED_AT`` wins, so late
    arrivals of older versions change nothing and replays are harmless. The
    stream's checkpoint lives under ``base``; calling again resumes where the
    last run stopped. Returns the current table.
    """
    folders = stream_folders(base)
    key = list(UNIT_KEY)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, folders["target"], key, "REPORTED_AT")

    run_available(units_stream(spark, source, file_pattern, max_files_per_trigger), apply, folders["checkpoint"])
    return read_current(spark, folders["target"], CRASH_UNITS, key, "REPORTED_AT")
