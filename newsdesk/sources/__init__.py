"""Readers and writers: Parquet tables, delimited text, JSON, XML and RSS."""

from newsdesk.sources.tables import read_table

__all__ = ["read_table"]
