"""Idle time between a wagon's consecutive trips.

The previous trip of a wagon is the one before it in order of
``departure_time`` then ``trip_id``; the idle gap runs from that trip's
arrival to this trip's departure. Gaps are signed: overlapping trips give
negative gaps, and they are kept.

Skew. A plain ``lag`` over ``PARTITION BY wagon_id`` sorts each wagon's whole
history in one task, so one very busy wagon (or the NULL wagon group) can
hold a large share of the table in a single task. ``with_previous_arrival``
splits each wagon's timeline into calendar buckets of its departures:

1. ``lag`` inside each (wagon, bucket) gives the previous arrival of every trip
   except the first of its bucket;
2. for each bucket the arrival of its last trip is known from the same window;
3. the first trip of a bucket takes the last arrival of the wagon's previous
   non-empty bucket, found by a second ``lag`` over one row per
   (wagon, bucket): at most four rows a year per wagon, however busy the
   wagon is.

The rows are never joined back; bucket heads and the remaining rows are
unioned, so the extra cost is one shuffle of bucket heads. It is small because
a wagon runs several trips a quarter; most days have one trip or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import fractional_hours_between, report_order, round_ratio, whole_hours_between
from railyard.operators.curation import latest_trips, trip_view


def with_previous_arrival(trips: DataFrame, bucket: str = "quarter") -> DataFrame:
    """Add ``previous_arrival``: the arrival of the same wagon's previous trip.

    ``trips`` must hold one row per ``trip_id`` with ``wagon_id``,
    ``departure_time`` and ``arrival_time``. A NULL ``wagon_id`` is treated as
    one group. ``bucket`` is a ``date_trunc`` unit used to split timelines.
    """
    cols = trips.columns
    t = trips.withColumn("_bucket", F.date_trunc(bucket, F.col("departure_time")))
    in_bucket = Window.partitionBy("wagon_id", "_bucket").orderBy("departure_time", "trip_id")
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    t = (
        t.withColumn("_prev_in_bucket", F.lag("arrival_time").over(in_bucket))
        .withColumn("_pos", F.row_number().over(in_bucket))
        .withColumn("_bucket_last_arrival", F.last("arrival_time").over(whole_bucket))
    )
    across_buckets = Window.partitionBy("wagon_id").orderBy("_bucket")
    heads = t.filter(F.col("_pos") == 1).withColumn(
        "previous_arrival", F.lag("_bucket_last_arrival").over(across_buckets)
    )
    rest = t.filter(F.col("_pos") > 1).withColumn("previous_arrival", F.col("_prev_in_bucket"))
    return heads.select(*cols, "previous_arrival").unionByName(rest.select(*cols, "previous_arrival"))


def idle_gaps(trips: DataFrame, curated: bool = False) -> DataFrame:
    """Whole-hour idle gaps per trip that has a previous arrival: ``wagon_id, gap``."""
    t = trip_view(trips, ["wagon_id", "departure_time", "arrival_time"], curated)
    prev = with_previous_arrival(t)
    return prev.filter(F.col("previous_arrival").isNotNull()).select(
        "wagon_id", whole_hours_between("previous_arrival", "departure_time").alias("gap")
    )


def idle_measures(trips: DataFrame, curated: bool = False) -> DataFrame:
    """Per wagon group with at least one gap: ``gap_sum``, ``gap_count``, ``max_gap``.

    ``trips`` may also be a stored result of this function, which is returned as it is.
    """
    if "gap_sum" in trips.columns:
        return trips
    return idle_gaps(trips, curated).groupBy("wagon_id").agg(
        F.sum("gap").alias("gap_sum"),
        F.count("gap").alias("gap_count"),
        F.max("gap").alias("max_gap"),
    )


def wagon_idle_time(trips: DataFrame, curated: bool = False) -> DataFrame:
    """Mean and longest whole-hour idle gap per wagon (NULL wagon is one group)."""
    m = idle_measures(trips, curated=curated)
    return m.select(
        "wagon_id",
        round_ratio("gap_sum", "gap_count").alias("avg_idle_hrs"),
        F.col("max_gap").cast("long").alias("max_idle_hrs"),
    ).orderBy(*report_order("avg_idle_hrs", "wagon_id"))


def idle_time_report(trips: DataFrame, curated: bool = False) -> DataFrame:
    """The report's idle-time section: ``wagon_idle_time`` under the report's names."""
    return wagon_idle_time(trips, curated=curated).select(
        "wagon_id",
        F.col("avg_idle_hrs").alias("avg_idle_hr"),
        F.col("max_idle_hrs").alias("max_idle_hr"),
    )


def trip_idle_gaps(trips: DataFrame, curated: bool = False) -> DataFrame:
    """Every latest trip record with ``idle_hours``, the fractional gap before it.

    NULL for a wagon's first trip, when the previous arrival is NULL and for
    every trip with a NULL ``wagon_id``.
    """
    t = trips if curated else latest_trips(trips)
    prev = with_previous_arrival(t)
    idle = F.when(
        F.col("wagon_id").isNotNull(), fractional_hours_between("previous_arrival", "departure_time")
    )
    return prev.select(*t.columns, idle.alias("idle_hours"))


def wagon_idle_risk(wagons: DataFrame, trips: DataFrame, share: float = 0.25) -> DataFrame:
    """Active wagons whose mean whole-hour idle gap is in the top ``share`` of active wagons.

    The cut-off is the approximate ``1 - share`` quantile of the active
    wagons' mean gaps (a mergeable sketch, one row). Returns the wagon, its
    trips, its mean and longest gap, most idle first when sorted by
    ``avg_idle_hr``.
    """
    from railyard.functions import trim_space

    active = wagons.filter(F.lower(trim_space("status")) == "active").select("wagon_id")
    latest = latest_trips(trips, ["wagon_id", "departure_time", "arrival_time"])
    t = latest.filter(F.col("wagon_id").isNotNull())
    counts = t.groupBy("wagon_id").agg(F.count(F.lit(1)).alias("total_trips"))
    m = idle_measures(latest, curated=True).filter(F.col("wagon_id").isNotNull()).join(active, "wagon_id", "left_semi")
    m = m.withColumn("_mean", F.col("gap_sum").cast("double") / F.col("gap_count"))
    cut = m.agg(F.percentile_approx("_mean", 1.0 - share, 10_000).alias("_cut"))
    # The cut-off is a one-row aggregate.
    risky = m.crossJoin(F.broadcast(cut)).filter(F.col("_mean") >= F.col("_cut"))
    return risky.join(counts, "wagon_id", "left").select(
        "wagon_id",
        F.coalesce(F.col("total_trips"), F.lit(0)).cast("long").alias("total_trips"),
        round_ratio("gap_sum", "gap_count").alias("avg_idle_hr"),
        F.col("max_gap").cast("long").alias("max_idle_hr"),
    )
