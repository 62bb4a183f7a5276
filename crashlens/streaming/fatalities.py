"""Crashes whose killed males' death count exceeds a threshold, maintained from a
stream of person records.

A streaming aggregation keeps the running sum per crash in the state store
(restored from the checkpoint on restart); every micro-batch upserts the
updated sums into a result table, versioned by batch, so a replayed batch
rewrites the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import labels as L
from crashlens.schema import CRASH_PERSONS
from crashlens.streaming.upsert import read_current, stream_folders, upsert_by_key

TOTALS = T.StructType(
    [
        T.StructField("CRASH_ID", T.LongType(), True),
        T.StructField("total_male_deaths", T.LongType(), True),
        T.StructField("_batch", T.LongType(), True),
    ]
)


def persons_stream(
    spark: SparkSession, source: str, file_pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of the Parquet files in folder ``source`` (optionally only names matching ``file_pattern``)."""
    reader = spark.readStream.schema(CRASH_PERSONS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def male_fatality_crashes_stream(
    spark: SparkSession,
    source: str,
    base: str,
    more_than: int = 2,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every person record available at ``source``; return crashes whose total exceeds ``more_than``."""
    folders = stream_folders(base)
    killed_males = persons_stream(spark, source, file_pattern, max_files_per_trigger).where(
        (F.col("PRSN_INJRY_SEV_ID") == L.KILLED) & (F.col("PRSN_GNDR_ID") == L.MALE)
    )
    totals = killed_males.groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").cast("bigint").alias("total_male_deaths"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        versioned = batch.withColumn("_batch", F.lit(batch_id).cast("long"))
        upsert_by_key(versioned, folders["target"], ["CRASH_ID"], "_batch")

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(apply)
        .option("checkpointLocation", folders["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    table = read_current(spark, folders["target"], TOTALS, ["CRASH_ID"], "_batch")
    return table.where(F.col("total_male_deaths") > more_than).select("CRASH_ID", "total_male_deaths")
