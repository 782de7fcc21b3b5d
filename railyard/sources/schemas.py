"""Declared schemas of the five fleet tables.

Every reader passes these schemas explicitly, so no job depends on schema
inference and a changed upstream file fails loudly instead of silently
re-typing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

WAGONS = T.StructType(
    [
        T.StructField("wagon_id", T.StringType()),
        T.StructField("wagon_type", T.StringType()),
        T.StructField("capacity_tons", T.IntegerType()),
        T.StructField("commissioning_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("wagon_age_years", T.IntegerType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("distance_km", T.IntegerType()),
        T.StructField("zone", T.StringType()),
    ]
)

TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("wagon_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("departure_time", T.TimestampNTZType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("planned_duration_hrs", T.IntegerType()),
        T.StructField("actual_duration_hrs", T.IntegerType()),
        T.StructField("trip_status", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

CARGO = T.StructType(
    [
        T.StructField("consignment_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("cargo_type", T.StringType()),
        T.StructField("weight_tons", T.DecimalType(12, 2)),
    ]
)

MAINTENANCE = T.StructType(
    [
        T.StructField("maintenance_id", T.StringType()),
        T.StructField("wagon_id", T.StringType()),
        T.StructField("maintenance_date", T.DateType()),
        T.StructField("maintenance_type", T.StringType()),
        T.StructField("downtime_days", T.IntegerType()),
        T.StructField("remarks", T.StringType()),
    ]
)

# The five inputs in the order the reports list them.
TABLE_NAMES = ("wagons", "routes", "trips", "cargo", "maintenance")

SCHEMAS: dict[str, T.StructType] = {
    "wagons": WAGONS,
    "routes": ROUTES,
    "trips": TRIPS,
    "cargo": CARGO,
    "maintenance": MAINTENANCE,
}

TRIP_COLUMNS = tuple(TRIPS.fieldNames())


def schema_of(name: str) -> T.StructType:
    """The declared schema of fleet table ``name``."""
    try:
        return SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown fleet table {name!r}; expected one of {TABLE_NAMES}") from None
