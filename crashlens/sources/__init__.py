"""Readers for the crash tables: typed scans, location maps and ingest."""

from crashlens.sources.tables import (
    Locations,
    read_csv,
    read_table,
    read_tables,
    read_typed_csv,
    table_path,
)

__all__ = [
    "Locations",
    "read_csv",
    "read_table",
    "read_tables",
    "read_typed_csv",
    "table_path",
]
