"""Readers with declared schemas: service tables, CSV exports and landing lines."""

from reelrank.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
