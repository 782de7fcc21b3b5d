"""Inputs and outputs: declared schemas, table readers, CSV exchange, stored tables."""

from railyard.sources.schemas import SCHEMAS, TABLE_NAMES, schema_of
from railyard.sources.tables import FleetTables, load_fleet, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "schema_of", "FleetTables", "load_fleet", "read_table"]
