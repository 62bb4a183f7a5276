"""Typed table scans and per-environment location maps.

Every crash table is bound to its declared schema by column name: extra
columns are ignored, a missing one fails at once (before any analysis runs),
and types are cast to the declared ones. Scans stay lazy, so Catalyst prunes
columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schema import KEY_COLUMNS, TABLE_NAMES, schema_of

SUPPORTED_FORMATS = ("parquet", "csv", "orc", "json")


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    """Conventional location of ``table`` below ``data_dir``: ``<dir>/<table>.<fmt>``."""
    schema_of(table)
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def bind_schema(df: DataFrame, table: str, strict_keys: bool = True) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them to their types.

    Key columns are cast strictly, so a malformed key fails the job instead of
    turning into NULL; other columns use ``try_cast`` and become NULL when a
    text cannot be read as the declared type.
    """
    schema = schema_of(table)
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks required column(s): {', '.join(missing)}")
    keys = set(KEY_COLUMNS[table])
    cols: list[Column] = []
    for fld in schema.fields:
        source = F.col(f"`{present[fld.name.lower()]}`")
        if df.schema[present[fld.name.lower()]].dataType == fld.dataType:
            cols.append(source.alias(fld.name))
        elif fld.name in keys and strict_keys:
            cols.append(source.cast(fld.dataType).alias(fld.name))
        else:
            cols.append(source.try_cast(fld.dataType).alias(fld.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Lazy, typed scan of one crash table stored at ``table_path(data_dir, table, fmt)``."""
    return read_table_at(spark, table_path(data_dir, table, fmt), table, fmt)


def read_table_at(
    spark: SparkSession, path: str, table: str, fmt: str = "parquet", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Lazy, typed scan of ``table`` stored at an explicit ``path``.

    The stored schema is read, and checked for missing columns, on every call.
    """
    opts = dict(options or {})
    if fmt == "csv":
        return read_typed_csv(spark, path, table, **opts)
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    return bind_schema(spark.read.format(fmt).options(**opts).load(path), table)


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = TABLE_NAMES, fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """Typed scans of several tables, keyed by table name."""
    return {name: read_table(spark, data_dir, name, fmt) for name in tables}


def read_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Generic CSV scan with a header row and inferred column types.

    Inference costs an extra pass over the file and turns zip codes such as
    ``02134`` into numbers; the typed crash tables use ``read_typed_csv``.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_typed_csv(spark: SparkSession, path: str, table: str, **options: str) -> DataFrame:
    """CSV scan of a crash table: every field read as text by header name, then cast.

    A partial declared schema would bind CSV columns by position, so the file
    is read as strings using its header and bound by name instead. Empty
    fields become NULL; ``NA`` stays an ordinary string.
    """
    schema_of(table)
    reader = spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    return bind_schema(reader.csv(path), table)


@dataclass(frozen=True)
class Locations:
    """Where one environment keeps its input tables and writes its results.

    A location map is a mapping ``environment -> settings`` with the keys
    ``input_dir``, ``output_dir``, optionally ``format``, optionally
    ``options`` (reader options, such as a CSV ``nullValue``) and optionally
    ``tables`` (table name -> file or folder name below ``input_dir``)::

        {"prod": {"input_dir": "s3://crashes/raw", "output_dir": "s3://crashes/results",
                  "format": "parquet", "tables": {"crash_units": "units"}}}

    Resolution fails for an unknown environment or table, so a job can check
    every location before it runs any analysis.
    """

    env: str
    input_dir: str
    output_dir: str
    fmt: str = "parquet"
    table_files: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def resolve(cls, location_map: Mapping[str, Mapping[str, object]], env: str) -> Locations:
        if env not in location_map:
            known = ", ".join(sorted(location_map)) or "none"
            raise KeyError(f"unknown environment {env!r}; known: {known}")
        settings = location_map[env]
        for key in ("input_dir", "output_dir"):
            if not settings.get(key):
                raise KeyError(f"environment {env!r} does not set {key!r}")
        fmt = str(settings.get("format", "parquet"))
        if fmt not in SUPPORTED_FORMATS:
            raise ValueError(f"environment {env!r} names unsupported format {fmt!r}")
        files = dict(settings.get("tables", {}) or {})
        for name in files:
            schema_of(name)
        options = {str(k): str(v) for k, v in dict(settings.get("options", {}) or {}).items()}
        return cls(env, str(settings["input_dir"]), str(settings["output_dir"]), fmt, files, options)

    @classmethod
    def from_json(cls, path: str, env: str) -> Locations:
        with open(path, encoding="utf-8") as handle:
            return cls.resolve(json.load(handle), env)

    def input_path(self, table: str) -> str:
        schema_of(table)
        name = self.table_files.get(table, f"{table}.{self.fmt}")
        return f"{self.input_dir.rstrip('/')}/{name}"

    def output_path(self, result: str) -> str:
        return f"{self.output_dir.rstrip('/')}/{result}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return read_table_at(spark, self.input_path(table), table, self.fmt, self.options)
