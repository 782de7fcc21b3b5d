"""The dashboard's trip table: one wide row per trip, so that no chart needs a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import delay_hours, title_label, upper_label
from railyard.operators.curation import latest_trips
from railyard.operators.idle import trip_idle_gaps
from railyard.operators.loading import load_class, trip_load
from railyard.operators.maintenance import risk_labels


def dashboard_trips(wagons: DataFrame, routes: DataFrame, trips: DataFrame, cargo: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Every trip with its wagon, route, delay, load, idle time before it and maintenance risk.

    Trips with unknown wagons or routes stay, with NULL for what is not known.
    ``load_status`` is set for trips of registered wagons that have cargo rows.
    """
    w = wagons.select("wagon_id", upper_label("wagon_type").alias("wagon_type"), "capacity_tons", F.lit(True).alias("_registered"))
    r = routes.select("route_id", "source", "destination", title_label("zone").alias("zone"))
    loads = trip_load(cargo).withColumn("_loaded", F.lit(True))
    risk = risk_labels(maintenance).select("wagon_id", "maintenance_risk")
    latest = latest_trips(trips, ["wagon_id", "route_id", "departure_time", "arrival_time", "planned_duration_hrs", "actual_duration_hrs"])
    # Latest records and loads are both dealt by trip, so they are joined before idle times deal the rows by wagon.
    loaded = latest.join(loads, "trip_id", "left").select(
        "trip_id", "wagon_id", "route_id", "departure_time", "arrival_time", delay_hours().alias("delay_hr"), "total_load_tons", "_loaded"
    )
    wide = trip_idle_gaps(loaded, curated=True).join(w, "wagon_id", "left").join(risk, "wagon_id", "left").join(r, "route_id", "left")
    return wide.select(
        "trip_id", "departure_time", "wagon_id", "wagon_type", "route_id", "source", "destination", "zone",
        "delay_hr",
        F.col("total_load_tons").alias("load_tons"),
        F.when(F.col("_loaded") & F.col("_registered"), load_class()).alias("load_status"),
        "idle_hours", "maintenance_risk",
    )
