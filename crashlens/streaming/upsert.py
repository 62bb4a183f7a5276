"""Upserts of micro-batches into an append-only Parquet table.

Every batch adds its rows, one per key, as new files; nothing stored is ever replaced or
deleted. A reader takes, for each key, the row with the greatest version. That rule is a
maximum, so late versions, repeated batches and batches of which only some files were
written before a stop all lead to the same table once the batch is run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.operators import latest_per_key


def upsert_by_key(updates: DataFrame, target: str, keys: Sequence[str], version: str) -> None:
    """Add ``updates`` to the table at ``target``, where per key the greatest ``version`` counts."""
    latest_per_key(updates, keys, version).write.mode("append").parquet(target)


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows stored at ``path``, or none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_current(spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str], version: str) -> DataFrame:
    """The table that ``upsert_by_key`` keeps at ``target``: one row per key."""
    return latest_per_key(read_stored(spark, target, schema), keys, version)


def stream_folders(base: str) -> dict[str, str]:
    """Target, side-table and checkpoint folders of a streaming job rooted at ``base``."""
    root = base.rstrip("/")
    return {"target": f"{root}/table", "side": f"{root}/side", "checkpoint": f"{root}/_checkpoint"}


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything the source holds now through ``handler`` (``foreachBatch``), then stop.

    Progress is recorded in ``checkpoint``; a later call (or a restart after
    a crash) resumes after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
