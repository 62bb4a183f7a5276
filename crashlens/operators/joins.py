"""Join compositions: semi joins against small value sets, absence tests and a
skew-safe equi-join for pair tables that must be produced row by row."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def semi_join_values(df: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Keep rows of ``df`` whose ``column`` is a non-NULL member of ``values[column]``.

    ``values`` must be small by construction (a top-N result, for example),
    because it is broadcast. An empty set keeps nothing.
    """
    members = values.select(column).where(F.col(column).isNotNull())
    return df.join(F.broadcast(members), column, "left_semi")


def count_per_key_with_nulls(df: DataFrame, key: str, payload: str) -> DataFrame:
    """Per non-NULL ``key``: its rows (``rows``) and those whose ``payload`` is NULL (``null_rows``)."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(payload).isNull(), F.lit(1))).alias("null_rows"),
        )
    )


def hot_keys(df: DataFrame, keys: Sequence[str], share: float, min_rows: int, total: int | None = None) -> DataFrame:
    """Keys holding at least ``share`` of all rows (and at least ``min_rows`` rows), with their row counts.

    At most ``1 / share`` keys can qualify, so the list has a proven size
    bound: it is gathered once (two small jobs: a row count and a per-key
    count filtered by the threshold) and returned as a local DataFrame that
    is safe to broadcast and costs nothing to reuse. A caller that knows the
    row count passes it as ``total`` and saves the first job.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    spark = df.sparkSession
    total = df.count() if total is None else total
    threshold = max(min_rows, math.ceil(total * share))
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    bound = int(math.floor(1 / share))
    rows = counts.where(F.col("_rows") >= threshold).limit(bound).collect()
    key_fields = [df.schema[k] for k in keys]
    schema = T.StructType([*key_fields, T.StructField("_rows", T.LongType(), False)])
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def salted_inner_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    share: float = 0.001,
    min_rows: int = 1000,
    target_rows_per_split: int = 100_000,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join on ``keys`` that spreads heavily skewed keys over many tasks.

    Keys of ``big`` holding at least ``share`` of its rows are hot. Their rows
    get a salt derived from a hash of the whole row (deterministic, so a
    recomputed task reproduces the same split), and the matching rows of
    ``small`` are repeated once per salt value. Other keys join with salt 0.
    Every pair is produced exactly once, and no task receives more than about
    ``target_rows_per_split`` rows of a hot key. NULL keys never match.
    A ``hot`` list from an earlier ``hot_keys`` call on the same ``big``
    side can be passed to reuse it across repeated joins.
    """
    key_list = list(keys)
    if hot is None:
        hot = hot_keys(big, key_list, share, min_rows)
    if hot.isEmpty():
        return big.join(small, key_list)
    splits = F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(target_rows_per_split)))
    hot = F.broadcast(hot.withColumn("_splits", splits.cast("int")).drop("_rows"))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = (
        big.join(hot, key_list, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_splits").cast("long")).cast("int")),
        )
        .drop("_splits")
    )
    small_salted = (
        small.join(hot, key_list, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)))
        .drop("_splits")
    )
    return big_salted.join(small_salted, [*key_list, "_salt"], "inner").drop("_salt")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL group is a group like any other).

    The output has each key once (taken from the left, or from the right for
    right-only rows of an outer join) followed by the other columns of both sides.
    """
    key_list = list(keys)
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = None
    for k in key_list:
        test = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = test if cond is None else cond & test
    joined = lhs.join(rhs, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in key_list]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in key_list]
    others = [F.col(f"_l.{c}") for c in left.columns if c not in key_list]
    others += [F.col(f"_r.{c}") for c in right.columns if c not in key_list]
    return joined.select(*key_cols, *others)
