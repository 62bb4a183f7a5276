"""Building small crash tables from a few hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import schema_of

T0 = dt.datetime(2022, 3, 1, 12, 0, 0)


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the declared schema of ``table``; unnamed columns are NULL."""
    schema = schema_of(table)
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    if unknown:
        raise KeyError(f"{table} has no column(s) {sorted(unknown)}")
    data = [tuple(r.get(name) for name in schema.fieldNames()) for r in rows]
    return spark.createDataFrame(data, schema)


def unit(crash: int | None, nbr: int | None, **values) -> dict:
    row = {"CRASH_ID": crash, "UNIT_NBR": nbr, "REPORTED_AT": T0}
    row.update(values)
    return row


def person(crash: int | None, nbr: int | None, prsn: int = 1, **values) -> dict:
    row = {"CRASH_ID": crash, "UNIT_NBR": nbr, "PRSN_NBR": prsn}
    row.update(values)
    return row
