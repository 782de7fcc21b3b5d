"""Where wagons are over time: daily availability, double bookings and the history of trip records.

Intervals are compared through calendar days: an interval is listed under each
day it touches, and rows meet on (wagon, day). A busy wagon is spread over as
many keys as it has days, so no task holds its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import upper_label
from railyard.operators.curation import distinct_maintenance, latest_trips
from railyard.sources.schemas import TRIP_COLUMNS


def _finished_trips(trips: DataFrame) -> DataFrame:
    """Latest record of every trip of a known wagon that arrived after it left."""
    t = latest_trips(trips, ["wagon_id", "departure_time", "arrival_time"])
    return t.filter("wagon_id IS NOT NULL AND arrival_time > departure_time")


def fleet_daily_availability(wagons: DataFrame, trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Per day and wagon type: wagons in the fleet, and how many ran, were in maintenance or stood idle.

    Days run from the first to the last departure of a registered wagon. A
    wagon belongs to the fleet from its commissioning date, or always when that
    is unknown. On a day with both a trip and maintenance it counts as running.
    """
    w = wagons.select("wagon_id", upper_label("wagon_type").alias("wagon_type"), "commissioning_date")
    t = _finished_trips(trips).join(wagons.select("wagon_id"), "wagon_id", "left_semi")
    # One row: the ends of the calendar.
    span = F.broadcast(t.agg(F.to_date(F.min("departure_time")).alias("first"), F.to_date(F.max("departure_time")).alias("last")))

    runs = t.select("wagon_id", F.to_date("departure_time").alias("start"), F.to_date("arrival_time").alias("end"), F.lit(True).alias("runs"))
    events = distinct_maintenance(maintenance, ["wagon_id", "maintenance_date", "downtime_days"]).filter("downtime_days > 0")
    repairs = events.select(
        "wagon_id", F.col("maintenance_date").alias("start"),
        F.date_add("maintenance_date", F.col("downtime_days") - 1).alias("end"), F.lit(False).alias("runs"),
    )
    clipped = runs.unionByName(repairs).crossJoin(span).withColumns(
        {"start": F.greatest("start", "first"), "end": F.least("end", "last")}
    )
    busy = (
        clipped.filter("start <= end")
        .select("wagon_id", "runs", F.explode(F.sequence("start", "end")).alias("day"))
        .groupBy("wagon_id", "day").agg(F.max("runs").alias("runs"))
        .join(w, "wagon_id").filter("commissioning_date IS NULL OR commissioning_date <= day")
        .groupBy("wagon_type", "day").agg(F.count_if("runs").alias("running"), F.count_if(~F.col("runs")).alias("in_maintenance"))
    )

    joined = w.crossJoin(span).groupBy(
        "wagon_type", F.greatest("commissioning_date", "first").alias("day")  # an unknown date counts from the first day
    ).agg(F.count(F.lit(1)).alias("new"))
    calendar = w.select("wagon_type").distinct().crossJoin(span).select("wagon_type", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("wagon_type").orderBy("day")
    counts = calendar.join(joined, ["wagon_type", "day"], "left").join(busy, ["wagon_type", "day"], "left").fillna(0)
    return counts.withColumn("fleet", F.sum("new").over(so_far)).select(
        "day", "wagon_type", "fleet", "running", "in_maintenance",
        (F.col("fleet") - F.col("running") - F.col("in_maintenance")).alias("idle"),
    )


def wagon_timeline_conflicts(trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Trips that share time with another trip, or with maintenance, of the same wagon.

    Of two overlapping intervals one starts within the other. The one that
    starts later is listed under its first day only, so each pair meets once.
    Two trips give one row, under the smaller ``trip_id``.
    """
    t = _finished_trips(trips).select(
        "wagon_id", F.col("departure_time").alias("start"), F.col("arrival_time").alias("end"),
        "trip_id", F.col("trip_id").cast("string").alias("id"),
    )
    m = distinct_maintenance(maintenance, ["wagon_id", "maintenance_date", "downtime_days"])
    start = F.col("maintenance_date").cast("timestamp_ntz")
    m = m.filter("wagon_id IS NOT NULL AND downtime_days > 0").select(
        "wagon_id", start.alias("start"), (start + F.make_dt_interval("downtime_days")).alias("end"),
        F.lit(None).cast("long").alias("trip_id"), F.col("maintenance_id").alias("id"),
    )
    taken = t.unionByName(m)
    a = taken.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date("end")))).alias("a")
    b = taken.withColumn("day", F.to_date("start")).alias("b")
    one_first = F.struct("a.start", F.col("a.trip_id").isNull(), "a.id") < F.struct("b.start", F.col("b.trip_id").isNull(), "b.id")
    met = a.join(
        b,
        (F.col("a.wagon_id") == F.col("b.wagon_id")) & (F.col("a.day") == F.col("b.day")) & one_first
        & (F.col("b.start") < F.col("a.end")) & (F.col("a.trip_id").isNotNull() | F.col("b.trip_id").isNotNull()),
    )
    two_trips = F.col("a.trip_id").isNotNull() & F.col("b.trip_id").isNotNull()
    return met.select(
        F.col("a.wagon_id").alias("wagon_id"),
        F.least("a.trip_id", "b.trip_id").alias("trip_id"),
        F.when(two_trips, "trip").otherwise("maintenance").alias("conflict"),
        F.when(two_trips, F.greatest("a.trip_id", "b.trip_id").cast("string"))
        .when(F.col("a.trip_id").isNull(), F.col("a.id")).otherwise(F.col("b.id")).alias("other_id"),
        F.col("b.start").alias("overlap_start"),
        F.timestamp_diff("MINUTE", F.col("b.start"), F.least("a.end", "b.end")).alias("overlap_minutes"),
    )


def trip_record_history(trips: DataFrame) -> DataFrame:
    """Every record of every trip with the time it was valid and the columns it changed.

    Copies collapse before the shuffle, so a window holds only the distinct
    records of one trip.
    """
    records = trips.select(*TRIP_COLUMNS).distinct()
    in_order = Window.partitionBy("trip_id").orderBy("recorded_at")
    changed = [
        F.when(~F.col(c).eqNullSafe(F.lag(c).over(in_order)), F.lit(c))
        for c in TRIP_COLUMNS if c not in ("trip_id", "recorded_at")
    ]
    is_first = F.lag("recorded_at").over(in_order).isNull()
    return records.select(
        *TRIP_COLUMNS,
        F.lead("recorded_at").over(in_order).alias("valid_to"),
        F.lead("recorded_at").over(in_order).isNull().alias("is_current"),
        F.when(is_first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*changed))).alias("changed_columns"),
    )
