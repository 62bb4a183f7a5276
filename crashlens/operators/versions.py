"""Latest version per key: the merge rule behind the current-version tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``, columns unchanged.

    The maximum is taken over a struct that leads with ``version`` and holds
    every other column, so exact copies collapse, ties between different rows
    resolve the same way on every run, and the result does not depend on
    input order. Partial aggregation reduces each key on the map side before
    the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != version]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_best")
    merged = df.groupBy(*keys).agg(best)
    return merged.select(*[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in [version, *others]]).select(
        *df.columns
    )
