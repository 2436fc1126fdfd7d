"""Readers and writers of the job exports: Parquet, CSV, JSON, JDBC and snapshots."""

from jobledger.sources.schemas import KEYS, SCHEMAS
from jobledger.sources.tables import Tables, conform, conform_export, lowercase_columns, read_table, read_tables

__all__ = [
    "KEYS",
    "SCHEMAS",
    "Tables",
    "conform",
    "conform_export",
    "lowercase_columns",
    "read_table",
    "read_tables",
]
