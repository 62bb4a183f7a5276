"""Top-k, rank slices and top-per-group selections.

Ties are broken by the label ascending with NULL last wherever a question
leaves them open, so repeated runs return the same rows. Rank-with-ties
selections use ``rank()``, which Spark plans with a per-partition group limit
before the single final window, so only candidate rows move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_then_label(measure: str, label: str | Sequence[str]) -> list[Column]:
    """Ordering: ``measure`` descending (NULL last), then the label(s) ascending (NULL last)."""
    labels = [label] if isinstance(label, str) else list(label)
    return [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in labels]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a sort-plus-limit, planned as a top-k)."""
    return df.orderBy(*order).limit(k)


def rank_slice(df: DataFrame, order: Sequence[Column], lo: int, hi: int, name: str) -> DataFrame:
    """Rows numbered ``lo`` to ``hi`` (1-based) in ``order``, with their number in ``name``.

    Only the first ``hi`` rows are kept before numbering, so the window runs on
    at most ``hi`` rows however large the input is.
    """
    head = df.orderBy(*order).limit(hi)
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(name).between(lo, hi))


def top_k_with_ties(
    df: DataFrame, measure: str, k: int, partition_by: Sequence[str] = (), name: str | None = None
) -> DataFrame:
    """Rows whose rank (1 + rows with a strictly higher ``measure``) is at most ``k``.

    Ties at the cut are all kept, so the result may exceed ``k`` rows per
    partition. ``name`` keeps the rank as a column.
    """
    window = Window.orderBy(F.col(measure).desc())
    if partition_by:
        window = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc())
    rank_col = name or "_rank"
    ranked = df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= k)
    return ranked if name else ranked.drop(rank_col)


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per ``group``: the first in ``order``."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(window)).where(F.col("_pos") == 1).drop("_pos")


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per value of ``column``; NULL is one value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def most_frequent(df: DataFrame, column: str, n: int, name: str = "count") -> DataFrame:
    """The ``n`` values of ``column`` with the most rows, NULL included.

    The result has at most ``n`` rows by construction, which is what lets
    callers broadcast it.
    """
    return top_k(value_counts(df, column, name), desc_then_label(name, column), n)
