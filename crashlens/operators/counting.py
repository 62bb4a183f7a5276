"""Counting helpers that keep results as one-row DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row holding the number of rows of ``df`` (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sum_or_zero(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """One row holding the sum of ``expr`` as BIGINT, 0 for empty input."""
    return df.agg(F.coalesce(F.sum(expr), F.lit(0)).cast("bigint").alias(name))


def count_distinct_values(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: distinct values of ``column``, NULL counting as one value.

    ``count(DISTINCT c)`` skips NULL; this adds one when a NULL is present.
    """
    c = F.col(column)
    return df.agg(
        (F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0)))
        .cast("bigint")
        .alias(name)
    )
