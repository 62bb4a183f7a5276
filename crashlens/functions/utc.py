"""Calendar fields of a timestamp in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(column: str) -> Column:
    """The UTC calendar date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(column)) / 86_400).cast("int"))


def utc_hour(column: str) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(F.col(column)) / 3_600), F.lit(24)).cast("int")
