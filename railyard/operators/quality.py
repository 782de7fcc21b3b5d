"""Data-quality checks on the raw tables: missing and dangling keys, record validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.profiling import flag_duplicates

VALIDATION_REASONS = (
    "null_wagon",
    "unknown_wagon",
    "null_route",
    "unknown_route",
    "arrival_before_departure",
    "duplicate",
)


def trips_missing_keys(trips: DataFrame) -> DataFrame:
    """Trip records (every row, copies included) with a NULL wagon id or route id."""
    return trips.filter(F.col("wagon_id").isNull() | F.col("route_id").isNull())


def _orphans(df: DataFrame, col: str, keys: DataFrame, key: str, label: str) -> DataFrame:
    """NULL rows, orphan rows and orphan values of ``df.col`` against ``keys.key``.

    Rows are first counted per distinct referencing value (a map-side combined
    aggregate), so the anti join sees one row per value, not per record.
    """
    per_value = df.groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_rows"))
    known = keys.select(F.col(key).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    dangling = per_value.filter(F.col("_v").isNotNull()).join(known, "_v", "left_anti")
    nulls = per_value.filter(F.col("_v").isNull()).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("null_rows"))
    orphans = dangling.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values")
    )
    # Both sides are one-row aggregates.
    return nulls.crossJoin(F.broadcast(orphans)).select(
        F.lit(label).alias("reference"),
        F.col("null_rows").cast("long"),
        F.col("orphan_rows").cast("long"),
        F.col("orphan_values").cast("long"),
    )


def orphan_references(
    trips: DataFrame, wagons: DataFrame, routes: DataFrame, cargo: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """NULL and dangling references: trip wagons and routes, cargo trips, maintenance wagons."""
    parts = [
        _orphans(trips, "wagon_id", wagons, "wagon_id", "trips.wagon_id"),
        _orphans(trips, "route_id", routes, "route_id", "trips.route_id"),
        _orphans(cargo, "trip_id", trips, "trip_id", "cargo.trip_id"),
        _orphans(maintenance, "wagon_id", wagons, "wagon_id", "maintenance.wagon_id"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def validate_trips(trips: DataFrame, wagons: DataFrame, routes: DataFrame) -> DataFrame:
    """Every trip record with ``valid`` and the ordered list of checks it fails.

    Checks, in order: ``null_wagon``, ``unknown_wagon`` (no registered wagon
    with exactly that id), ``null_route``, ``unknown_route``,
    ``arrival_before_departure`` and ``duplicate`` (an exact copy of another
    row; exactly one row of each identical set is not flagged). All columns of
    the record are kept so valid and quarantined rows can be stored.
    """
    flagged = flag_duplicates(trips)
    known_wagons = wagons.select("wagon_id", F.lit(True).alias("_known_wagon")).dropDuplicates(["wagon_id"])
    known_routes = routes.select("route_id", F.lit(True).alias("_known_route")).dropDuplicates(["route_id"])
    j = flagged.join(known_wagons, "wagon_id", "left").join(known_routes, "route_id", "left")
    checks = [
        F.when(F.col("wagon_id").isNull(), F.lit("null_wagon")),
        F.when(F.col("wagon_id").isNotNull() & F.col("_known_wagon").isNull(), F.lit("unknown_wagon")),
        F.when(F.col("route_id").isNull(), F.lit("null_route")),
        F.when(F.col("route_id").isNotNull() & F.col("_known_route").isNull(), F.lit("unknown_route")),
        F.when(F.col("arrival_time") < F.col("departure_time"), F.lit("arrival_before_departure")),
        F.when(F.col("is_duplicate"), F.lit("duplicate")),
    ]
    reasons = F.array_compact(F.array(*checks))
    return j.select(*trips.columns, reasons.alias("reasons")).withColumn("valid", F.size("reasons") == 0)


def trip_validation(trips: DataFrame, wagons: DataFrame, routes: DataFrame) -> DataFrame:
    """``trip_id, recorded_at, valid, reasons`` for every trip record."""
    return validate_trips(trips, wagons, routes).select("trip_id", "recorded_at", "valid", "reasons")
