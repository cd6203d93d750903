"""Readers and writers: the project's Parquet tables, CSV files and report exports."""

from countylens.sources.tables import SCHEMAS, inline_table, read_table

__all__ = ["SCHEMAS", "inline_table", "read_table"]
