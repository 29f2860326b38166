"""Readers of the landed tables, the archived feed pages and live feeds."""

from dockflow.sources.tables import (
    read_availability_raw,
    read_feed_pages,
    read_stations_raw,
    read_table,
    table_path,
)

__all__ = [
    "read_availability_raw",
    "read_feed_pages",
    "read_stations_raw",
    "read_table",
    "table_path",
]
