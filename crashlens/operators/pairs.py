"""Counting the rows of a join without materialising the join.

Many questions count pairs of rows that share a key (a person row and a unit
row of the same unit, say), grouped by attributes of either side. Joining the
raw rows multiplies copies and concentrates a heavily skewed key (one crash
holding a tenth of all person rows) in one task. Instead the many-rows-per-key
side is first reduced to one row per key and attribute with a row count;
partial aggregation collapses the hot key on the map side. The other side
joins with its raw rows (or also reduced, when it too has many rows per key),
and the pair count per group is the sum of the counts, or of their products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_counts(df: DataFrame, keys: Sequence[str], by: Sequence[str] = (), name: str = "n") -> DataFrame:
    """Rows per (``keys`` + ``by``) combination, with NULL keys dropped (they never pair)."""
    not_null = None
    for k in keys:
        test = F.col(k).isNotNull()
        not_null = test if not_null is None else not_null & test
    return df.where(not_null).groupBy(*keys, *by).agg(F.count(F.lit(1)).alias(name))


def pair_weights(left: DataFrame, right: DataFrame, keys: Sequence[str], left_n: str | None, right_n: str) -> DataFrame:
    """Inner-join ``left`` to the keyed count table ``right``; ``pairs`` counts the joined raw pairs.

    ``left`` is either a keyed count table too (``left_n`` names its count)
    or raw rows (``left_n`` is None, each row weighing 1). Raw rows are the
    better choice for a side with about one row per key: reducing it first
    would only add a shuffle. NULL keys never match.
    """
    joined = left.join(right, list(keys), "inner")
    weight = F.col(right_n) if left_n is None else F.col(left_n) * F.col(right_n)
    return joined.withColumn("pairs", weight)


def sum_pairs(joined: DataFrame, by: Sequence[str], name: str, when: Column | None = None) -> DataFrame:
    """Sum ``pairs`` per ``by``; with ``when``, pairs failing it count 0 (the group stays)."""
    weight = F.col("pairs") if when is None else F.when(when, F.col("pairs")).otherwise(F.lit(0))
    return joined.groupBy(*by).agg(F.sum(weight).cast("bigint").alias(name))
