"""Table-level maintenance jobs that write new tables: exact-copy removal and
crash-consistent subsets for development runs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.parallel import run_all
from crashlens.schema import TABLE_NAMES


def _counts(spark: SparkSession, table: str, before: DataFrame, after_path: str, before_name: str, after_name: str) -> DataFrame:
    """One row: ``table`` and the row counts of ``before`` and of the table written at ``after_path``.

    Both inputs are counted in a single aggregation over their union, so no
    join of one-row results is needed. The written table has the schema of
    ``before``, which is passed to the reader instead of being inferred again.
    """
    tagged = before.select(F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        spark.read.schema(before.schema).parquet(after_path).select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    )
    return tagged.agg(
        F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias(before_name),
        F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias(after_name),
    ).select(F.lit(table).alias("table_name"), before_name, after_name)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def exact_copy_removal(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str, parallelism: int = 4
) -> DataFrame:
    """Write each table with exact copies removed; return rows in, rows out and copies removed.

    Rows are copies when every column is equal, NULL matching NULL. Rows that
    differ anywhere (re-submitted versions) all stay, so running the job on
    its own output removes nothing. Each table is written to
    ``<output_dir>/<table>``, replacing an earlier run's output.
    """
    paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in TABLE_NAMES}
    run_all({name: partial(_write, tables[name].distinct(), paths[name]) for name in TABLE_NAMES}, parallelism)
    parts = [_counts(spark, name, tables[name], paths[name], "rows_in", "rows_out") for name in TABLE_NAMES]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary.withColumn("copies_removed", F.col("rows_in") - F.col("rows_out"))


def _copy_count_sql(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT COUNT(*) FROM {table}) AS rows_in, "
        f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS rows_out"
    )


EXACT_COPY_REMOVAL_SQL = (
    "SELECT table_name, rows_in, rows_out, rows_in - rows_out AS copies_removed FROM ("
    + " UNION ALL ".join(_copy_count_sql(t) for t in TABLE_NAMES)
    + ")"
)


def crash_subset_extract(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    output_dir: str,
    modulus: int = 100,
    residue: int = 0,
    parallelism: int = 4,
) -> DataFrame:
    """Write, from every table, the rows of crashes whose id leaves ``residue`` modulo ``modulus``.

    Whole crashes are kept in every table (copies and versions included), so
    joins inside the subset stay intact. Rows with a NULL ``CRASH_ID`` are
    never chosen. The predicate is pushed into the Parquet scan.
    """
    if modulus <= 0 or not 0 <= residue < modulus:
        raise ValueError("need modulus > 0 and 0 <= residue < modulus")
    paths = {name: f"{output_dir.rstrip('/')}/{name}" for name in TABLE_NAMES}
    chosen = {
        name: tables[name].where(F.col("CRASH_ID").isNotNull() & (F.pmod(F.col("CRASH_ID"), F.lit(modulus)) == residue))
        for name in TABLE_NAMES
    }
    run_all({name: partial(_write, chosen[name], paths[name]) for name in TABLE_NAMES}, parallelism)
    parts = [_counts(spark, name, tables[name], paths[name], "rows_in", "rows_kept") for name in TABLE_NAMES]
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary


CRASH_SUBSET_EXTRACT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows_in, "
    f"COUNT(*) FILTER (WHERE CRASH_ID IS NOT NULL AND ((CRASH_ID % 100) + 100) % 100 = 0) AS rows_kept FROM {t}"
    for t in TABLE_NAMES
) + ")"
