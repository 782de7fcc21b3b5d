"""Cargo loading: load per trip, load as a share of capacity, and load classes.

A *loaded trip* is the latest record of a trip whose ``wagon_id`` names a
registered wagon and which has at least one cargo row. Its load is the exact
decimal sum of ``weight_tons`` over its consignments (each ``consignment_id``
once, NULL weights ignored, NULL when all are NULL).

Classes compare the exact load percentage ``100 * load / capacity`` with the
limits by cross-multiplying in decimals (``100 * load > 100 * capacity``), so
a trip loaded to exactly 100% or 70% is never pushed over a limit by floating
point. A NULL or zero capacity, or a NULL load, gives no percentage and falls
into the middle class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import delay_hours, percent, report_order, round_ratio, title_label, upper_label
from railyard.operators.curation import distinct_cargo, trip_view

_EXACT = "decimal(38,0)"

# Class labels used by the different report sections, as (over, under, middle).
SAVED_REPORT_LABELS = ("OVERLOAD", "utilization", "OPTIMAL")
REPORT_LABELS = ("overloaded", "underutilized", "optimal")

# Partitions for each split of the input where a task holds all rows of a partition several times.
_PARTS_OF_SPLIT = 32


def trip_load(cargo: DataFrame) -> DataFrame:
    """Total cargo weight per ``trip_id`` in cargo: ``trip_id, total_load_tons``.

    ``cargo`` may also be a stored result of this function, which is not summed again.
    """
    if "total_load_tons" in cargo.columns:
        return cargo.select("trip_id", "total_load_tons")
    c = distinct_cargo(cargo, ["trip_id", "weight_tons"])
    return c.groupBy("trip_id").agg(F.sum("weight_tons").alias("total_load_tons"))


def loaded_trips(
    trips: DataFrame, cargo: DataFrame, wagons: DataFrame, columns: Sequence[str] = (), curated: bool = False
) -> DataFrame:
    """One row per loaded trip: ``trip_id, wagon_id, capacity_tons, total_load_tons`` and ``columns``.

    Cargo is summed per trip before any join, and trips and loads are both
    hash-partitioned on ``trip_id`` by their own aggregations, so their join
    needs no further shuffle. ``trips`` may also be a stored result of this
    function with the same columns or more, which is not joined again.
    """
    result = ["trip_id", "wagon_id", "capacity_tons", "total_load_tons", *columns]
    if set(result) <= set(trips.columns):
        return trips.select(*result)
    t = trip_view(trips, ["wagon_id", *columns], curated).filter(F.col("wagon_id").isNotNull())
    with_load = t.join(trip_load(cargo), "trip_id", "inner")
    return with_load.join(wagons.select("wagon_id", "capacity_tons"), "wagon_id", "inner").select(*result)


def _exceeds(load: Column, capacity: Column, limit: int, above: bool) -> Column:
    """Exact ``100 * load / capacity > limit`` (or ``<`` when ``above`` is False)."""
    lhs = load * F.lit(100)
    rhs = capacity.cast("decimal(20,0)") * F.lit(limit)
    pos = (lhs > rhs) if above else (lhs < rhs)
    neg = (lhs < rhs) if above else (lhs > rhs)
    return F.when(capacity > 0, pos).when(capacity < 0, neg)


def load_class(
    over: int = 100,
    under: int = 70,
    labels: tuple[str, str, str] = REPORT_LABELS,
    load: str = "total_load_tons",
    capacity: str = "capacity_tons",
) -> Column:
    """Class of the exact, unrounded load percentage."""
    hi, lo, mid = labels
    l, c = F.col(load), F.col(capacity)
    return F.when(_exceeds(l, c, over, True), hi).when(_exceeds(l, c, under, False), lo).otherwise(mid)


def utilization_pct(load: str = "total_load_tons", capacity: str = "capacity_tons") -> Column:
    """``100 * load / capacity`` rounded half away from zero to 2 places; NULL without a capacity."""
    # load has two decimal places, so 100 * load / capacity == (load * 100) / capacity exactly.
    return round_ratio((F.col(load) * F.lit(100)).cast(_EXACT), F.col(capacity))


def load_utilization(trips: DataFrame, cargo: DataFrame, wagons: DataFrame, curated: bool = False) -> DataFrame:
    """Load as a rounded percentage of capacity for every loaded trip."""
    lt = loaded_trips(trips, cargo, wagons, curated=curated)
    return lt.select(
        "trip_id", "wagon_id", "capacity_tons", "total_load_tons", utilization_pct().alias("utilization_pct")
    )


def load_class_report(trips: DataFrame, cargo: DataFrame, wagons: DataFrame, over: int = 100, under: int = 70, curated: bool = False) -> DataFrame:
    """Loaded trips labelled on their *rounded* percentage: Overloaded, underutilization or optimal."""
    u = load_utilization(trips, cargo, wagons, curated=curated)
    p = F.col("utilization_pct")
    label = F.when(p > over, "Overloaded").when(p < under, "underutilization").otherwise("optimal")
    return u.withColumn("load_status", label)


def _class_counts(trips, cargo, wagons, over, under, labels, curated: bool = False) -> DataFrame:
    lt = loaded_trips(trips, cargo, wagons, curated=curated)
    return lt.groupBy(load_class(over, under, labels).alias("load_status")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def load_status_counts(trips: DataFrame, cargo: DataFrame, wagons: DataFrame, over: int = 100, under: int = 70, curated: bool = False) -> DataFrame:
    """Loaded trips per exact load class, with the saved report's labels."""
    return _class_counts(trips, cargo, wagons, over, under, SAVED_REPORT_LABELS, curated=curated)


def load_status_report(trips: DataFrame, cargo: DataFrame, wagons: DataFrame, over: int = 100, under: int = 70, curated: bool = False) -> DataFrame:
    """Loaded trips per exact load class, with lower-case labels."""
    return _class_counts(trips, cargo, wagons, over, under, REPORT_LABELS, curated=curated)


def wagon_overloads(
    trips: DataFrame, cargo: DataFrame, wagons: DataFrame, over: int = 100, as_written: bool = False, curated: bool = False
) -> DataFrame:
    """Per wagon: loaded trips and those above ``over`` percent.

    ``as_written=True`` counts trips *below* ``over`` instead, reproducing an
    inverted test in the original report. Exactly ``over`` and NULL never count.
    """
    lt = loaded_trips(trips, cargo, wagons, curated=curated)
    hit = _exceeds(F.col("total_load_tons"), F.col("capacity_tons"), over, not as_written)
    return lt.groupBy("wagon_id").agg(
        F.count(F.lit(1)).alias("total_trip"), F.count_if(F.coalesce(hit, F.lit(False))).alias("overloaded_trips")
    ).orderBy(*report_order("overloaded_trips", "wagon_id"))


def route_underloads(
    trips: DataFrame, cargo: DataFrame, wagons: DataFrame, routes: DataFrame, under: int = 70, curated: bool = False
) -> DataFrame:
    """Per known route: loaded trips and those below ``under`` percent."""
    lt = loaded_trips(trips, cargo, wagons, ["route_id"], curated=curated)
    low = _exceeds(F.col("total_load_tons"), F.col("capacity_tons"), under, False)
    per_route = lt.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("total_trip"), F.count_if(F.coalesce(low, F.lit(False))).alias("underutilized_trips")
    )
    return per_route.join(routes.select("route_id"), "route_id", "left_semi").orderBy(
        *report_order("underutilized_trips", "route_id")
    )


def load_vs_delay(trips: DataFrame, cargo: DataFrame, wagons: DataFrame, over: int = 100, under: int = 70, curated: bool = False) -> DataFrame:
    """Mean delay of loaded trips per exact load class."""
    lt = loaded_trips(trips, cargo, wagons, ["planned_duration_hrs", "actual_duration_hrs"], curated=curated)
    d = delay_hours()
    g = lt.groupBy(load_class(over, under).alias("load_stats")).agg(
        F.sum(d.cast("long")).alias("_s"), F.count(d).alias("_n")
    )
    return g.select("load_stats", round_ratio("_s", "_n").alias("avg_delay_hr"))


def zone_load_status(
    trips: DataFrame, cargo: DataFrame, wagons: DataFrame, routes: DataFrame, over: int = 100, under: int = 70
) -> DataFrame:
    """Loaded trips per zone and exact load class (counted per route first, then per zone)."""
    lt = loaded_trips(trips, cargo, wagons, ["route_id"])
    per_route = lt.groupBy("route_id", load_class(over, under).alias("load_status")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    z = per_route.join(routes.select("route_id", "zone"), "route_id", "inner")
    return z.groupBy(title_label("zone").alias("zone"), "load_status").agg(F.sum("_n").alias("trip_count"))


def cargo_type_summary(cargo: DataFrame) -> DataFrame:
    """Consignments, trips and tonnage per commodity (labels compared ignoring case and space).

    The number of partitions grows with the input, and the memory of a task does not.
    """
    parts = _PARTS_OF_SPLIT * max(1, cargo.rdd.getNumPartitions())
    c = distinct_cargo(cargo, ["trip_id", "cargo_type", "weight_tons"], parts)
    g = c.groupBy(title_label("cargo_type").alias("cargo_type")).agg(
        F.count(F.lit(1)).alias("consignments"),
        F.countDistinct("trip_id").alias("trips"),
        F.sum("weight_tons").alias("total_tons"),
        F.count("weight_tons").alias("_weighed"),
    )
    return g.select(
        "cargo_type",
        "consignments",
        "trips",
        "total_tons",
        round_ratio((F.col("total_tons") * F.lit(100)).cast(_EXACT), F.col("_weighed") * F.lit(100)).alias("avg_tons"),
    )


def overload_tonnage_by_route(
    trips: DataFrame, cargo: DataFrame, wagons: DataFrame, routes: DataFrame, over: int = 100
) -> DataFrame:
    """Per known route and departure month: overloaded trips and the tons carried above capacity.

    The excess of a trip is ``load - capacity`` when its exact load exceeds
    ``over`` percent of capacity; summed as exact decimals. It sizes the
    penalty risk of overloading per route.
    """
    lt = loaded_trips(trips, cargo, wagons, ["route_id", "departure_time"])
    hit = F.coalesce(_exceeds(F.col("total_load_tons"), F.col("capacity_tons"), over, True), F.lit(False))
    excess = F.when(hit, F.col("total_load_tons") - F.col("capacity_tons"))
    per_route = lt.groupBy(
        "route_id",
        F.year("departure_time").cast("int").alias("trip_year"),
        F.month("departure_time").cast("int").alias("trip_month"),
    ).agg(
        F.count(F.lit(1)).alias("loaded_trips"),
        F.count_if(hit).alias("overloaded_trips"),
        F.coalesce(F.sum(excess), F.lit(0)).cast("decimal(22,2)").alias("excess_tons"),
    )
    return per_route.join(routes.select("route_id"), "route_id", "left_semi")


def underload_consolidation(trips: DataFrame, cargo: DataFrame, wagons: DataFrame, routes: DataFrame) -> DataFrame:
    """Trips per route that fuller wagons of the same type would have saved on the same day.

    The largest wagons are filled first. Wagons of equal capacity are one row
    with a count, so a group has few rows however many trips left that day.
    """
    loaded = loaded_trips(trips, cargo, wagons, ["route_id", "departure_time"]).filter("capacity_tons > 0 AND total_load_tons > 0")
    types = wagons.select("wagon_id", upper_label("wagon_type").alias("wagon_type"))
    group = ["route_id", "day", "wagon_type"]
    sizes = (
        loaded.join(types, "wagon_id").join(routes.select("route_id"), "route_id", "left_semi")
        .groupBy("route_id", F.to_date("departure_time").alias("day"), "wagon_type", (F.col("capacity_tons").cast("long") * 100).alias("capacity"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum((F.col("total_load_tons") * 100).cast("long")).alias("load"))
    )
    larger = Window.partitionBy(*group).orderBy(F.desc("capacity")).rowsBetween(Window.unboundedPreceding, -1)
    room = F.coalesce(F.sum(F.col("capacity") * F.col("trips")).over(larger), F.lit(0))
    left = sizes.withColumn("left", F.greatest(F.sum("load").over(Window.partitionBy(*group)) - room, F.lit(0)))
    needed = left.withColumn("needed", F.least("trips", F.expr("(left + capacity - 1) div capacity")))
    totals = needed.groupBy("route_id").agg(F.sum("trips").alias("loaded_trips"), F.sum("needed").alias("needed_trips"))
    saved = totals.withColumn("saved_trips", F.col("loaded_trips") - F.col("needed_trips"))
    return saved.select("*", percent("saved_trips", "loaded_trips").alias("saved_pct"))
