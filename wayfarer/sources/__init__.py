"""Declared schemas of the four raw tables and checked readers and writers."""

from wayfarer.sources.tables import (
    FLIGHTS,
    HOTELS,
    SCHEMAS,
    SESSIONS,
    USERS,
    Tables,
    load_tables,
    read_table,
)
from wayfarer.sources.sinks import write_table

__all__ = [
    "FLIGHTS", "HOTELS", "SCHEMAS", "SESSIONS", "USERS", "Tables",
    "load_tables", "read_table", "write_table",
]
