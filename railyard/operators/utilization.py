"""Wagon utilization: trip counts, classes, busy time, monthly trend and Pareto view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import delay_hours, percent, report_order, round_ratio, trim_space, upper_label
from railyard.operators.curation import latest_trips, trip_view
from railyard.operators.idle import idle_measures
from railyard.operators.ranking import rank_globally

_EXACT = "decimal(38,0)"


def trip_counts(trips: DataFrame, curated: bool = False) -> DataFrame:
    """Trips per wagon id as stored (NULL wagon ids form one row), unordered."""
    return trip_view(trips, ["wagon_id"], curated).groupBy("wagon_id").agg(F.count(F.lit(1)).alias("total_trips"))


def trips_per_wagon(trips: DataFrame, ascending: bool = False, curated: bool = False) -> DataFrame:
    """Trips run by each wagon id as stored; NULL wagon ids form one row.

    Ordered by trip count, most first (the report) or fewest first
    (``ascending=True``, the chart).
    """
    return trip_counts(trips, curated=curated).orderBy(*report_order("total_trips", "wagon_id", descending=not ascending))


def classify_against_mean(
    df: DataFrame,
    value: str,
    high: str,
    low: str,
    labels: tuple[str, str, str],
    inclusive: bool,
) -> DataFrame:
    """Label each row of ``df`` against the mean of non-NULL ``value`` over all rows.

    ``high`` and ``low`` are decimal factors given as text (``"1.2"``), so the
    comparison ``value >= 1.2 * mean`` is done exactly as
    ``value * groups * 10 >= 12 * total`` in 38-digit decimals. ``inclusive``
    chooses ``>=``/``<=`` over ``>``/``<``. A NULL value, or no mean, gets the
    middle label.
    """
    totals = df.agg(
        F.sum(F.col(value).cast(_EXACT)).alias("_total"),
        F.count(value).alias("_groups"),
    )
    hi_label, lo_label, mid_label = labels
    v = F.col(value).cast(_EXACT) * F.col("_groups").cast(_EXACT)
    hi = F.col("_total") * F.lit(high).cast("decimal(20,10)")
    lo = F.col("_total") * F.lit(low).cast("decimal(20,10)")
    is_high = (v >= hi) if inclusive else (v > hi)
    is_low = (v <= lo) if inclusive else (v < lo)
    label = F.when(is_high, hi_label).when(is_low, lo_label).otherwise(mid_label)
    # The mean is a single row: broadcasting it is bounded by construction.
    return df.crossJoin(F.broadcast(totals)).withColumn("_label", label).drop("_total", "_groups")


def utilization_class(trips: DataFrame, high: str = "1.2", low: str = "0.8", curated: bool = False) -> DataFrame:
    """High, medium or low utilization by trip count against the mean (bounds inclusive)."""
    counts = trip_counts(trips, curated=curated)
    labelled = classify_against_mean(
        counts,
        "total_trips",
        high,
        low,
        ("high utilization", "low utilization", "medium utilization"),
        inclusive=True,
    )
    return labelled.select("wagon_id", "total_trips", F.col("_label").alias("utilization_category"))


def active_wagon_usage(wagons: DataFrame, trips: DataFrame, status: str = "Active", curated: bool = False) -> DataFrame:
    """Every active wagon with its trip count, 0 when unused.

    A wagon is active when its trimmed status equals ``status`` ignoring case.
    """
    active = wagons.filter(F.lower(trim_space("status")) == status.lower()).select("wagon_id", "status")
    counts = trip_counts(trips, curated=curated).filter(F.col("wagon_id").isNotNull())
    return active.join(counts, "wagon_id", "left").select(
        "wagon_id", "status", F.coalesce(F.col("total_trips"), F.lit(0)).cast("long").alias("total_trips")
    ).orderBy(*report_order("total_trips", "wagon_id", descending=False))


def wagon_trip_measures(trips: DataFrame, curated: bool = False) -> DataFrame:
    """Per non-NULL wagon id: trips, delayed trips and exact delay sums."""
    t = trip_view(trips, ["wagon_id", "planned_duration_hrs", "actual_duration_hrs"], curated)
    d = delay_hours()
    return (
        t.filter(F.col("wagon_id").isNotNull())
        .groupBy("wagon_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(d > 0).alias("delayed"),
            F.sum(d.cast("long")).alias("delay_sum"),
            F.count(d).alias("delay_count"),
        )
    )


def wagon_type_utilization(wagons: DataFrame, trips: DataFrame) -> DataFrame:
    """Fleet size, trips, trips per wagon and delay rate per wagon type."""
    per_wagon = wagon_trip_measures(trips)
    w = wagons.select("wagon_id", upper_label("wagon_type").alias("wagon_type"))
    joined = w.join(per_wagon, "wagon_id", "left")
    g = joined.groupBy("wagon_type").agg(
        F.count(F.lit(1)).alias("wagons"),
        F.coalesce(F.sum("trips"), F.lit(0)).alias("total_trips"),
        F.coalesce(F.sum("delayed"), F.lit(0)).alias("delayed_trips"),
    )
    return g.select(
        "wagon_type",
        "wagons",
        F.col("total_trips").cast("long"),
        round_ratio("total_trips", "wagons").alias("avg_trips_per_wagon"),
        F.col("delayed_trips").cast("long"),
        percent("delayed_trips", "total_trips").alias("delay_pct"),
    )


def fleet_monthly_trend(trips: DataFrame) -> DataFrame:
    """Trips, delayed trips, delay rate and mean delay per calendar month of departure."""
    t = latest_trips(trips, ["departure_time", "planned_duration_hrs", "actual_duration_hrs"])
    d = delay_hours()
    g = t.groupBy(
        F.year("departure_time").alias("trip_year"), F.month("departure_time").alias("trip_month")
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(d > 0).alias("delayed_trips"),
        F.sum(d.cast("long")).alias("delay_sum"),
        F.count(d).alias("delay_count"),
    )
    return g.select(
        F.col("trip_year").cast("int"),
        F.col("trip_month").cast("int"),
        "total_trips",
        "delayed_trips",
        percent("delayed_trips", "total_trips").alias("delay_pct"),
        round_ratio("delay_sum", "delay_count").alias("avg_delay_hr"),
    )


def wagon_busy_hours(wagons: DataFrame, trips: DataFrame) -> DataFrame:
    """Per registered wagon: run hours and the share of its observed span spent moving."""
    t = latest_trips(trips, ["wagon_id", "departure_time", "arrival_time", "actual_duration_hrs"])
    per_wagon = (
        t.filter(F.col("wagon_id").isNotNull())
        .groupBy("wagon_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum(F.col("actual_duration_hrs").cast("long")).alias("run_hours"),
            F.min("departure_time").alias("first_departure"),
            F.max("arrival_time").alias("last_arrival"),
        )
    )
    joined = wagons.select("wagon_id").join(per_wagon, "wagon_id", "left")
    span_us = F.timestamp_diff("MICROSECOND", F.col("first_departure"), F.col("last_arrival"))
    run = F.coalesce(F.col("run_hours"), F.lit(0)).cast("long")
    # busy % = 100 * run_hours / (span_us / 3.6e9) = run_hours * 3.6e11 / span_us, exactly.
    busy = F.when(span_us > 0, round_ratio(run.cast(_EXACT) * F.lit(360_000_000_000).cast(_EXACT), span_us))
    return joined.select(
        "wagon_id",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
        run.alias("run_hours"),
        "first_departure",
        "last_arrival",
        busy.alias("busy_pct"),
    )


def delay_pareto_wagons(trips: DataFrame) -> DataFrame:
    """Wagons ranked by the positive delay hours they cause, with cumulative shares."""
    t = latest_trips(trips, ["wagon_id", "planned_duration_hrs", "actual_duration_hrs"])
    d = delay_hours()
    per_wagon = (
        t.filter(F.col("wagon_id").isNotNull() & (d > 0))
        .groupBy("wagon_id")
        .agg(F.sum(d.cast("long")).alias("delay_hours"))
    )
    total = per_wagon.agg(F.sum("delay_hours").alias("_total"))
    ranked = rank_globally(
        per_wagon,
        [F.col("delay_hours").desc(), F.col("wagon_id").asc()],
        running="delay_hours",
        running_col="_cum",
    )
    # ``total`` is a one-row aggregate.
    out = ranked.crossJoin(F.broadcast(total))
    return out.select(
        "wagon_id",
        F.col("delay_hours").cast("long"),
        "position",
        percent("delay_hours", "_total").alias("share_pct"),
        percent("_cum", "_total").alias("cumulative_pct"),
    )


def idle_band_trips(trips: DataFrame, bands: int = 4) -> DataFrame:
    """Mean trips per wagon in each quarter of wagons ranked by mean idle time."""
    latest = latest_trips(trips, ["wagon_id", "departure_time", "arrival_time"])
    t = latest.filter(F.col("wagon_id").isNotNull())
    trip_counts = t.groupBy("wagon_id").agg(F.count(F.lit(1)).alias("trips"))
    idle = idle_measures(latest, curated=True).filter(F.col("wagon_id").isNotNull())
    per_wagon = idle.join(trip_counts, "wagon_id", "inner").withColumn(
        "avg_idle", F.col("gap_sum").cast("double") / F.col("gap_count")
    )
    n = per_wagon.agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_globally(per_wagon, [F.col("avg_idle").asc(), F.col("wagon_id").asc()])
    # band = ceil(bands * p / N), in integers.
    banded = ranked.crossJoin(F.broadcast(n)).withColumn(
        "band", F.expr(f"CAST(({bands} * position + _n - 1) div _n AS INT)")
    )
    g = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("wagons"),
        F.min_by(F.struct("gap_sum", "gap_count"), "avg_idle").alias("_lo"),
        F.max_by(F.struct("gap_sum", "gap_count"), "avg_idle").alias("_hi"),
        F.sum("trips").alias("_trips"),
    )
    return g.select(
        "band",
        "wagons",
        round_ratio("_lo.gap_sum", "_lo.gap_count").alias("min_avg_idle"),
        round_ratio("_hi.gap_sum", "_hi.gap_count").alias("max_avg_idle"),
        round_ratio("_trips", "wagons").alias("avg_trips"),
    )


def late_record_audit(trips: DataFrame) -> DataFrame:
    """How late trip records are written after the trip ends, per month of departure.

    Lateness is ``recorded_at`` minus the arrival (or the departure while no
    arrival is known) in whole minutes, truncated toward zero. Every record
    counts, copies included.
    """
    lateness = F.timestamp_diff("MINUTE", F.coalesce(F.col("arrival_time"), F.col("departure_time")), F.col("recorded_at"))
    t = trips.select(F.year("departure_time").alias("trip_year"), F.month("departure_time").alias("trip_month"), lateness.alias("_late"))
    return t.groupBy("trip_year", "trip_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_late") > 1440).alias("late_1d"),
        F.count_if(F.col("_late") > 10080).alias("late_7d"),
        F.max("_late").cast("long").alias("max_lateness_minutes"),
    ).select(F.col("trip_year").cast("int"), F.col("trip_month").cast("int"), "records", "late_1d", "late_7d", "max_lateness_minutes")
