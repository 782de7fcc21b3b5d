"""Combined wagon views, risk lists and the overall operational health verdict.

Trips and maintenance meet only through ``wagon_id``, which makes them
many-to-many. Joining raw trips to raw events and then summing multiplies
every trip count by the wagon's event count and every downtime by its trip
count. These operators aggregate each side per wagon first and join the
per-wagon rows, which is both the intended answer and far cheaper (never
``n * m`` rows). ``as_written=True`` reproduces the inflated figures of the
original report from the same per-wagon aggregates:

=================  =========  ====================
measure            default    as written
=================  =========  ====================
total trips        n          n * max(m, 1)
delayed trips      d          d * max(m, 1)
downtime           T          T * max(n, 1)
=================  =========  ====================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import capitalized_label, delay_hours, percent, report_order, round_ratio
from railyard.operators.curation import distinct_maintenance, latest_trips, trip_view
from railyard.operators.idle import idle_measures
from railyard.operators.loading import REPORT_LABELS, load_class, loaded_trips
from railyard.operators.maintenance import maintenance_risk, wagon_maintenance_measures
from railyard.operators.utilization import wagon_trip_measures

_EXACT = "decimal(38,0)"
_MEAN_SCALE = 10**18


def exact_mean_of_ratios(numerator: Column | str, denominator: Column | str) -> tuple[Column, Column]:
    """Aggregates whose ratio is the unweighted mean of ``numerator / denominator`` over rows.

    Each ratio is carried as an integer number of 1e-18 units (truncated toward
    zero), so the mean is exact to 18 places before the final rounding.
    Returns ``(scaled_sum, count)``; combine with ``mean_of_ratios``.
    """
    n = (F.col(numerator) if isinstance(numerator, str) else numerator).cast(_EXACT)
    d = (F.col(denominator) if isinstance(denominator, str) else denominator).cast(_EXACT)
    top = F.abs(n) * F.lit(_MEAN_SCALE).cast(_EXACT)
    bottom = F.abs(d)
    truncated = (top - F.pmod(top, bottom)) / bottom
    negative = (n < 0) != (d < 0)
    scaled = F.when(d != 0, F.when(negative, -truncated).otherwise(truncated).cast(_EXACT))
    return F.sum(scaled), F.count(scaled)


def mean_of_ratios(scaled_sum: str, count: str) -> Column:
    """Round the mean built by ``exact_mean_of_ratios`` half away from zero to 2 places.

    The mean is first rounded to 12 places, which undoes the truncation of the
    ratios: 1/3 and 203/300 average exactly 0.505, a tie.
    """
    places = F.lit(10**12).cast(_EXACT)
    mean = F.round(F.col(scaled_sum) / (F.col(count) * F.lit(_MEAN_SCALE // 10**12)).cast(_EXACT)).cast(_EXACT)
    return round_ratio(mean, places)


def _both_sides(trips: DataFrame, maintenance: DataFrame, curated: bool = False) -> DataFrame:
    """Per-wagon trip and maintenance measures for wagon ids present in both, exactly."""
    t = wagon_trip_measures(trips, curated=curated)
    m = wagon_maintenance_measures(maintenance).filter(F.col("wagon_id").isNotNull())
    return t.join(m, "wagon_id", "inner")


def maintenance_delay_impact(trips: DataFrame, maintenance: DataFrame, as_written: bool = False, curated: bool = False) -> DataFrame:
    """Delayed and total trips of wagons that have both trips and maintenance events."""
    j = _both_sides(trips, maintenance, curated=curated)
    factor = F.col("events") if as_written else F.lit(1)
    return j.select(
        "wagon_id",
        (F.col("delayed") * factor).cast("long").alias("delayed_trips"),
        (F.col("trips") * factor).cast("long").alias("total_trips"),
    ).orderBy(*report_order("delayed_trips", "wagon_id"))


def downtime_vs_delay(
    trips: DataFrame, maintenance: DataFrame, high: int = 20, low: int = 10, as_written: bool = False, curated: bool = False
) -> DataFrame:
    """Mean of wagon mean delays per total-downtime band (inclusive middle band)."""
    j = _both_sides(trips, maintenance, curated=curated)
    banded_total = F.col("downtime") * F.col("trips") if as_written else F.col("downtime")
    band = (
        F.when(banded_total > high, "high downtime")
        .when(banded_total.between(low, high), "medium downtime")
        .otherwise("low downtime")
    )
    s, n = exact_mean_of_ratios("delay_sum", "delay_count")
    g = j.groupBy(band.alias("downtime_category")).agg(s.alias("_s"), n.alias("_n"))
    return g.select("downtime_category", mean_of_ratios("_s", "_n").alias("avg_delay"))


def registered_wagon_activity(
    wagons: DataFrame, trips: DataFrame, maintenance: DataFrame, curated: bool = False
) -> DataFrame:
    """One row per wagons row with its trip and maintenance measures (NULL when absent)."""
    t = wagon_trip_measures(trips, curated)
    m = wagon_maintenance_measures(maintenance).filter(F.col("wagon_id").isNotNull())
    return wagons.select("wagon_id").join(t, "wagon_id", "left").join(m, "wagon_id", "left")


def _risk_list(
    wagons, trips, maintenance, delays: int, days: int, as_written: bool, delayed_name: str, curated: bool = False
) -> DataFrame:
    a = registered_wagon_activity(wagons, trips, maintenance, curated=curated)
    n = F.coalesce(F.col("trips"), F.lit(0))
    d = F.coalesce(F.col("delayed"), F.lit(0))
    m = F.coalesce(F.col("events"), F.lit(0))
    if as_written:
        total = n * F.greatest(m, F.lit(1))
        delayed = d * F.greatest(m, F.lit(1))
        downtime = F.col("downtime") * F.greatest(n, F.lit(1))
    else:
        total, delayed, downtime = n, d, F.col("downtime")
    out = a.select(
        "wagon_id",
        total.cast("long").alias("total_trips"),
        delayed.cast("long").alias(delayed_name),
        downtime.cast("long").alias("downtime_days"),
        round_ratio("delay_sum", "delay_count").alias("avg_delay"),
    )
    return out.filter((F.col(delayed_name) > delays) & (F.col("downtime_days") > days)).orderBy(
        *report_order("downtime_days", "wagon_id")
    )


def high_risk_wagons(
    wagons: DataFrame, trips: DataFrame, maintenance: DataFrame, delays: int = 10, days: int = 15, as_written: bool = False, curated: bool = False
) -> DataFrame:
    """Registered wagons with more than ``delays`` delayed trips and more than ``days`` downtime days."""
    return _risk_list(wagons, trips, maintenance, delays, days, as_written, "delay_trips", curated=curated)


def wagon_watchlist(
    wagons: DataFrame, trips: DataFrame, maintenance: DataFrame, delays: int = 0, days: int = 15, as_written: bool = False, curated: bool = False
) -> DataFrame:
    """Registered wagons with any delayed trip and more than ``days`` downtime days."""
    return _risk_list(wagons, trips, maintenance, delays, days, as_written, "delayed_trips", curated=curated)


def wagon_scorecard(
    wagons: DataFrame, trips: DataFrame, maintenance: DataFrame, curated: bool = False, gaps: DataFrame | None = None
) -> DataFrame:
    """One row per registered wagon: trips, mean delay, mean idle, events and downtime; 0 when missing.

    ``gaps`` may be a stored result of ``idle_measures`` for the same trips.
    """
    latest = trip_view(
        trips, ["wagon_id", "departure_time", "arrival_time", "planned_duration_hrs", "actual_duration_hrs"], curated
    )
    i = idle_measures(latest if gaps is None else gaps, curated=True).filter(F.col("wagon_id").isNotNull())
    a = registered_wagon_activity(wagons, latest, maintenance, curated=True).join(i, "wagon_id", "left")
    zero = F.lit(0)
    return a.select(
        "wagon_id",
        F.coalesce(F.col("trips"), zero).cast("long").alias("total_trips"),
        F.coalesce(round_ratio("delay_sum", "delay_count"), F.lit(0.0)).alias("avg_delay_hr"),
        F.coalesce(round_ratio("gap_sum", "gap_count"), F.lit(0.0)).alias("avg_idle_hr"),
        F.coalesce(F.col("events"), zero).cast("long").alias("maintenance_event"),
        F.coalesce(F.col("downtime"), zero).cast("long").alias("downtime_days"),
    ).orderBy(*report_order("avg_delay_hr", "wagon_id"))


def fleet_delay_rate(trips: DataFrame, curated: bool = False) -> DataFrame:
    """One row: ``delay_pct`` over the latest record of every trip, plus the exact counts."""
    t = trip_view(trips, ["planned_duration_hrs", "actual_duration_hrs"], curated)
    d = delay_hours()
    g = t.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(d > 0).alias("_delayed"),
        F.sum(d.cast("long")).alias("_delay_sum"),
        F.count(d).alias("_delay_count"),
    )
    return g.withColumn("delay_pct", percent("_delayed", "total_trips"))


def high_risk_share(risk: DataFrame) -> DataFrame:
    """One row from a risk table: ``high_risk_wagons`` and ``high_risk_pct`` (labels compared ignoring case)."""
    g = risk.agg(
        F.count_if(F.lower(F.col("maintenance_risk")) == "high risk").alias("high_risk_wagons"),
        F.count(F.lit(1)).alias("_groups"),
    )
    return g.withColumn("high_risk_pct", percent("high_risk_wagons", "_groups"))


def health_label(
    delay_pct: Column, high_risk_pct: Column, high: tuple[float, float] = (40, 15), medium: tuple[float, float] = (20, 5)
) -> Column:
    """``High Risk``, ``Medium Risk`` or ``Healthy``; a NULL rate fails its test."""
    hi = (delay_pct > high[0]) | (high_risk_pct > high[1])
    mid = (delay_pct > medium[0]) | (high_risk_pct > medium[1])
    return F.when(F.coalesce(hi, F.lit(False)), "High Risk").when(F.coalesce(mid, F.lit(False)), "Medium Risk").otherwise("Healthy")


def operational_health_from(trips: DataFrame, risk: DataFrame, curated: bool = False) -> DataFrame:
    """The one-row verdict from trips and an already classified risk table."""
    # Both sides are global aggregates of exactly one row.
    both = fleet_delay_rate(trips, curated=curated).crossJoin(F.broadcast(high_risk_share(risk)))
    return both.select(
        "delay_pct",
        "high_risk_pct",
        health_label(F.col("delay_pct"), F.col("high_risk_pct")).alias("operational_health"),
    )


def operational_health(trips: DataFrame, maintenance: DataFrame, curated: bool = False) -> DataFrame:
    """One overall verdict from the fleet delay rate and the share of high-risk maintained wagons."""
    return operational_health_from(trips, maintenance_risk(maintenance), curated=curated)


def executive_kpis(wagons: DataFrame, trips: DataFrame, cargo: DataFrame, maintenance: DataFrame) -> DataFrame:
    """One row of the dashboard's key figures."""
    latest = latest_trips(
        trips, ["wagon_id", "departure_time", "arrival_time", "planned_duration_hrs", "actual_duration_hrs"]
    )
    delay = fleet_delay_rate(latest, curated=True)
    groups = latest.agg(F.count_distinct(F.col("wagon_id")).alias("_known"),
                                                    F.max(F.col("wagon_id").isNull().cast("int")).alias("_has_null"))
    s, n = exact_mean_of_ratios("gap_sum", "gap_count")
    idle = idle_measures(latest, curated=True).agg(s.alias("_idle_s"), n.alias("_idle_n"))
    classes = loaded_trips(latest, cargo, wagons, curated=True).agg(
        F.count_if(load_class(labels=REPORT_LABELS) == REPORT_LABELS[0]).alias("overloaded_trips"),
        F.count_if(load_class(labels=REPORT_LABELS) == REPORT_LABELS[1]).alias("underutilized_trips"),
    )
    downtime = distinct_maintenance(maintenance, ["downtime_days"]).agg(
        F.coalesce(F.sum(F.col("downtime_days").cast("long")), F.lit(0)).alias("downtime_days")
    )
    risk = high_risk_share(maintenance_risk(maintenance))
    # Every part is a one-row global aggregate, so these cross joins stay one row.
    row = delay
    for part in (groups, idle, classes, downtime, risk):
        row = row.crossJoin(F.broadcast(part))
    wagon_groups = F.col("_known") + F.coalesce(F.col("_has_null"), F.lit(0))
    return row.select(
        "total_trips",
        "delay_pct",
        round_ratio("_delay_sum", "_delay_count").alias("avg_delay_hr"),
        round_ratio("total_trips", wagon_groups).alias("avg_trips_per_wagon"),
        mean_of_ratios("_idle_s", "_idle_n").alias("avg_idle_hr"),
        "overloaded_trips",
        "underutilized_trips",
        F.col("downtime_days").cast("long"),
        F.col("high_risk_wagons").cast("long"),
        "high_risk_pct",
        health_label(F.col("delay_pct"), F.col("high_risk_pct")).alias("operational_health"),
    )


def with_last_maintenance(trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Add ``last_maintenance_date``, the latest on or before the departure date, and ``days_since_maintenance``.

    An as-of lookup expressed with a bounded window: both sides are reduced to
    distinct (wagon, calendar day) rows, event days and trip days are unioned,
    and a running ``max`` of event days over each wagon's day timeline gives the
    latest event on or before every trip day. A wagon's timeline has at most
    one row per calendar day however many trips it runs, so no task ever
    sorts a busy wagon's full trip history. Trips then pick up their day's
    answer with an equi-join on (wagon, day).
    """
    t = trips.withColumn("_day", F.to_date("departure_time"))
    events = (
        distinct_maintenance(maintenance, ["wagon_id", "maintenance_date"])
        .filter(F.col("wagon_id").isNotNull())
        .select("wagon_id", F.col("maintenance_date").alias("_day"))
        .distinct()
        .withColumn("_event_day", F.col("_day"))
        .withColumn("_kind", F.lit(0))
    )
    trip_days = (
        t.filter(F.col("wagon_id").isNotNull())
        .select("wagon_id", "_day")
        .distinct()
        .withColumn("_event_day", F.lit(None).cast("date"))
        .withColumn("_kind", F.lit(1))
    )
    timeline = Window.partitionBy("wagon_id").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asof = (
        events.unionByName(trip_days)
        .withColumn("last_maintenance_date", F.max("_event_day").over(timeline))
        .filter(F.col("_kind") == 1)
        .select("wagon_id", "_day", "last_maintenance_date")
    )
    return t.join(asof, ["wagon_id", "_day"], "left").select(
        *trips.columns, "last_maintenance_date", F.datediff("_day", "last_maintenance_date").cast("int").alias("days_since_maintenance")
    )


def trip_days_since_maintenance(trips: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Each trip with its wagon's latest maintenance on or before the departure date."""
    t = latest_trips(trips, ["wagon_id", "departure_time", "planned_duration_hrs", "actual_duration_hrs"]).select(
        "trip_id", "wagon_id", "departure_time", delay_hours().alias("delay_hr")
    )
    return with_last_maintenance(t, maintenance).select(
        "trip_id", "wagon_id", "departure_time", "delay_hr", "last_maintenance_date", "days_since_maintenance"
    )


def maintenance_effect_on_delays(trips: DataFrame, maintenance: DataFrame, days: int = 90) -> DataFrame:
    """Delays in the ``days`` before maintenance and after it, per maintenance type.

    Only events with trips on both sides count. Trips are summed per wagon and
    day first; they and the two periods of an event meet in blocks of 30 days,
    so an event never sees its wagon's whole history.
    """
    t = latest_trips(trips, ["wagon_id", "departure_time", "actual_duration_hrs", "planned_duration_hrs"])
    daily = (
        t.select("wagon_id", F.unix_date(F.to_date("departure_time")).alias("day"), delay_hours().alias("delay"))
        .filter("wagon_id IS NOT NULL AND delay IS NOT NULL").groupBy("wagon_id", "day")
        .agg(F.count("delay").alias("trips"), F.sum("delay").alias("hours"), F.count_if(F.col("delay") > 0).alias("delayed"))
        .withColumn("block", F.expr("day div 30"))
    )
    start = F.unix_date("maintenance_date")
    end = start + F.coalesce("downtime_days", F.lit(0))
    periods = F.array(
        F.struct(F.lit(True).alias("before"), (start - days).alias("low"), (start - 1).alias("high")),
        F.struct(F.lit(False).alias("before"), end.alias("low"), (end + days - 1).alias("high")),
    )
    events = distinct_maintenance(maintenance, ["wagon_id", "maintenance_date", "maintenance_type", "downtime_days"])
    sides = events.select("maintenance_id", "wagon_id", capitalized_label("maintenance_type").alias("maintenance_type"), F.inline(periods))
    sides = sides.withColumn("block", F.explode(F.expr("sequence(low div 30, high div 30)")))
    met = sides.join(daily, ["wagon_id", "block"]).filter("day BETWEEN low AND high")
    names = ("trips", "hours", "delayed")
    per_event = met.groupBy("maintenance_id", "maintenance_type").agg(
        *(F.sum(F.when(F.col("before") == side, F.col(c))).alias(f"{c}_{name}") for side, name in ((True, "before"), (False, "after")) for c in names)
    ).filter("trips_before > 0 AND trips_after > 0")
    totals = per_event.groupBy("maintenance_type").agg(
        F.count(F.lit(1)).alias("events"), *(F.sum(f"{c}_{name}").alias(f"{c}_{name}") for name in ("before", "after") for c in names)
    )
    return totals.select(
        "maintenance_type", "events",
        round_ratio("hours_before", "trips_before").alias("avg_delay_before"),
        round_ratio("hours_after", "trips_after").alias("avg_delay_after"),
        percent("delayed_before", "trips_before").alias("delay_pct_before"),
        percent("delayed_after", "trips_after").alias("delay_pct_after"),
    )
