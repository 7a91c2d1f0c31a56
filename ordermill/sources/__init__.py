"""Scans and sinks: raw entity reads, processed and curated Parquet zones, CSV export."""

from ordermill.sources.raw import bind_by_position, read_raw, read_raw_csv, read_table, table_path

__all__ = ["bind_by_position", "read_raw", "read_raw_csv", "read_table", "table_path"]
