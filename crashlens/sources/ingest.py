"""Typed ingest of the raw crash tables with a quarantine for unplaceable rows.

Each table is bound to its declared schema by column name (extra columns are
ignored, a missing one fails the job). A row is rejected when one of its key
columns is NULL, because it cannot be attached to a crash, unit or person;
everything else loads unchanged, copies and odd labels included. Loaded
tables and the quarantine are overwritten on every run, so a rerun gives the
same tables and counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.parallel import run_all
from crashlens.schema import KEY_COLUMNS, TABLE_NAMES
from crashlens.sources.tables import bind_schema

QUARANTINE = "_quarantine"


def missing_key(table: str) -> Column:
    """True when any key column of ``table`` is NULL.

    Written as a plain OR of NULL tests so the Parquet reader receives it
    and skips row groups whose statistics show no NULL keys.
    """
    any_null = None
    for k in KEY_COLUMNS[table]:
        test = F.col(k).isNull()
        any_null = test if any_null is None else any_null | test
    return any_null


def rejection_reason(table: str) -> Column:
    """NULL for a loadable row, else ``missing key: <columns>`` naming the NULL key columns."""
    missing = F.concat_ws(", ", *[F.when(F.col(k).isNull(), F.lit(k)) for k in KEY_COLUMNS[table]])
    return F.when(missing_key(table), F.concat(F.lit("missing key: "), missing))


def crash_tables_ingest(
    spark: SparkSession, raw: Mapping[str, DataFrame], output_dir: str, parallelism: int = 4
) -> DataFrame:
    """Load every raw table into ``<output_dir>/<table>`` and its rejects into the quarantine.

    The quarantine (``<output_dir>/_quarantine``, partitioned by table) keeps
    each rejected row whole as JSON with the table name and the reason.
    Returns rows read, loaded and rejected per table.
    """
    typed = {name: bind_schema(raw[name], name) for name in TABLE_NAMES}
    out = output_dir.rstrip("/")
    rejects = None
    for name in TABLE_NAMES:
        bad = typed[name].where(missing_key(name)).select(
            F.lit(name).alias("table_name"),
            rejection_reason(name).alias("reason"),
            F.to_json(F.struct(*[F.col(c) for c in typed[name].columns])).alias("row_json"),
        )
        rejects = bad if rejects is None else rejects.unionByName(bad)

    def load(name: str) -> None:
        typed[name].where(~missing_key(name)).write.mode("overwrite").parquet(f"{out}/{name}")

    def quarantine_rows() -> None:
        rejects.write.mode("overwrite").partitionBy("table_name").parquet(f"{out}/{QUARANTINE}")

    tasks = {name: partial(load, name) for name in TABLE_NAMES}
    tasks[QUARANTINE] = quarantine_rows
    run_all(tasks, parallelism)

    quarantine = spark.read.schema(rejects.schema).parquet(f"{out}/{QUARANTINE}")
    parts = []
    for name in TABLE_NAMES:
        tagged = (
            typed[name].select(F.lit(1).alias("_r"), F.lit(0).alias("_l"), F.lit(0).alias("_q"))
            .unionByName(spark.read.schema(typed[name].schema).parquet(f"{out}/{name}").select(F.lit(0).alias("_r"), F.lit(1).alias("_l"), F.lit(0).alias("_q")))
            .unionByName(
                quarantine.where(F.col("table_name") == name).select(F.lit(0).alias("_r"), F.lit(0).alias("_l"), F.lit(1).alias("_q"))
            )
        )
        parts.append(
            tagged.agg(
                *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(a) for c, a in
                  [("_r", "rows_read"), ("_l", "rows_loaded"), ("_q", "rows_rejected")]]
            ).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded", "rows_rejected")
        )
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary


def _ingest_count_sql(table: str) -> str:
    null_test = " OR ".join(f"{k} IS NULL" for k in KEY_COLUMNS[table])
    return (
        f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT ({null_test})) AS rows_loaded, "
        f"COUNT(*) FILTER (WHERE {null_test}) AS rows_rejected FROM {table}"
    )


CRASH_TABLES_INGEST_SQL = "SELECT * FROM (" + " UNION ALL ".join(_ingest_count_sql(t) for t in TABLE_NAMES) + ")"
