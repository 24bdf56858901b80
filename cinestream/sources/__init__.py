"""Readers and writers: parquet tables, text, CSV, JSON lines and delimited files."""
from cinestream.sources.tables import read_table

__all__ = [
    "read_table",
]
