"""Route, corridor and zone delay analyses.

All of them share one plan shape: take the latest record of each trip, derive
``delay_hr`` (actual minus planned hours), aggregate *per route_id first*, and
only then join the small route table. The join therefore sees one row per
route instead of one per trip, and the per-route partial aggregates are exact
sums that regroup losslessly by zone or corridor.

A trip is *delayed* when ``delay_hr > 0``; the mean delay covers every trip
with a known delay, early (negative) ones included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import delay_hours, percent, report_order, round_ratio, title_label
from railyard.operators.curation import latest_trips, trip_view

_EXACT = "decimal(38,0)"


def trip_delays(trips: DataFrame, columns: Sequence[str] = ("route_id",), curated: bool = False) -> DataFrame:
    """Latest trip records with ``delay_hr`` added, projected to ``columns``."""
    needed = [*columns, "planned_duration_hrs", "actual_duration_hrs"]
    return trip_view(trips, needed, curated).withColumn("delay_hr", delay_hours()).drop(
        *[c for c in ("planned_duration_hrs", "actual_duration_hrs") if c not in columns]
    )


def delay_measures(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Exact, re-aggregatable delay measures per group of ``keys``.

    ``total_trips`` rows, ``delayed_trips`` with ``delay_hr > 0``,
    ``delay_sum`` and ``delay_count`` over non-NULL delays, ``delay_sq_sum``
    for second moments and ``max_delay_hr``.
    """
    d = F.col("delay_hr")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(d > 0).alias("delayed_trips"),
        F.sum(d.cast("long")).alias("delay_sum"),
        F.count(d).alias("delay_count"),
        F.sum(d.cast("long") * d.cast("long")).alias("delay_sq_sum"),
        F.max(d).alias("max_delay_hr"),
    )


def regroup_delay_measures(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Combine ``delay_measures`` rows into coarser groups (sums of sums, max of max)."""
    return df.groupBy(*keys).agg(
        F.sum("total_trips").alias("total_trips"),
        F.sum("delayed_trips").alias("delayed_trips"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_count").alias("delay_count"),
        F.sum("delay_sq_sum").alias("delay_sq_sum"),
        F.max("max_delay_hr").alias("max_delay_hr"),
    )


def route_measures(trips: DataFrame, routes: DataFrame, extra_keys: Sequence[str | Column] = (), curated: bool = False) -> DataFrame:
    """Delay measures per known route (and ``extra_keys``), with the route's columns.

    Trips whose ``route_id`` is NULL or matches no ``routes.route_id`` exactly
    drop out at the inner join, after aggregation.
    """
    per_route = delay_measures(trip_delays(trips, ["route_id", "departure_time"] if extra_keys else ["route_id"], curated=curated),
                               ["route_id", *extra_keys])
    return per_route.join(routes, "route_id", "inner")


def _mean_delay() -> Column:
    return round_ratio("delay_sum", "delay_count")


def route_delays(trips: DataFrame, routes: DataFrame, curated: bool = False) -> DataFrame:
    """Delay count, rate, mean and maximum for every route that has trips."""
    m = route_measures(trips, routes, curated=curated)
    return m.select(
        "route_id",
        "source",
        "destination",
        "total_trips",
        F.col("delayed_trips").alias("delay_trips"),
        percent("delayed_trips", "total_trips").alias("delay_percentage"),
        _mean_delay().alias("avg_delay_hr"),
        F.col("max_delay_hr").cast("int").alias("max_delay_hr"),
    ).orderBy(*report_order("delay_percentage", "route_id"))


def bottleneck_routes(trips: DataFrame, routes: DataFrame, pct: float = 40, hours: float = 6, curated: bool = False) -> DataFrame:
    """Routes whose *rounded* delay rate exceeds ``pct`` and rounded mean delay exceeds ``hours``."""
    m = route_measures(trips, routes, curated=curated).select(
        "route_id",
        "source",
        "destination",
        "total_trips",
        percent("delayed_trips", "total_trips").alias("delay_pct"),
        _mean_delay().alias("avg_delay"),
    )
    return m.filter((F.col("delay_pct") > F.lit(pct)) & (F.col("avg_delay") > F.lit(hours))).orderBy(
        *report_order("delay_pct", "route_id")
    )


def route_delay_report(trips: DataFrame, routes: DataFrame, curated: bool = False) -> DataFrame:
    """The report's route section: trips, delayed trips, delay rate and mean delay per route."""
    m = route_measures(trips, routes, curated=curated)
    return m.select(
        "route_id",
        "total_trips",
        "delayed_trips",
        percent("delayed_trips", "total_trips").alias("delay_pct"),
        _mean_delay().alias("avg_delay"),
    ).orderBy(*report_order("delay_pct", "route_id"))


def distance_vs_delay(trips: DataFrame, routes: DataFrame, curated: bool = False) -> DataFrame:
    """Each route's stored distance beside its rounded mean delay (no coefficient)."""
    m = route_measures(trips, routes, curated=curated)
    return m.select("route_id", "distance_km", _mean_delay().alias("avg_delay")).orderBy(
        *report_order("avg_delay", "route_id")
    )


def zone_delays(trips: DataFrame, routes: DataFrame, curated: bool = False) -> DataFrame:
    """Delay count, rate and mean per operating zone.

    Zone labels are compared ignoring case and surrounding white space and
    reported trimmed in title case; a NULL zone is its own group.
    """
    m = regroup_delay_measures(route_measures(trips, routes, curated=curated), [title_label("zone").alias("zone")])
    return m.select(
        "zone",
        "total_trips",
        F.col("delayed_trips").alias("delay_trips"),
        percent("delayed_trips", "total_trips").alias("delay_percentage"),
        _mean_delay().alias("avg_delay_hr"),
    ).orderBy(*report_order("delay_percentage", "zone"))


def zone_monthly_delay_trend(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Zone delay rate and mean delay per calendar month of departure."""
    per_route_month = route_measures(
        trips,
        routes,
        [F.year("departure_time").alias("trip_year"), F.month("departure_time").alias("trip_month")],
    )
    m = regroup_delay_measures(per_route_month, [title_label("zone").alias("zone"), "trip_year", "trip_month"])
    return m.select(
        "zone",
        F.col("trip_year").cast("int"),
        F.col("trip_month").cast("int"),
        "total_trips",
        "delayed_trips",
        percent("delayed_trips", "total_trips").alias("delay_pct"),
        _mean_delay().alias("avg_delay_hr"),
    )


def week_start(ts: Column | str = "departure_time") -> Column:
    """Monday of the week holding ``ts``, as a date."""
    return F.to_date(F.date_trunc("week", ts if isinstance(ts, Column) else F.col(ts)))


def route_weekly_delay_trend(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Delay rate and mean delay of every known route per week of departure (weeks start on Monday)."""
    m = route_measures(trips, routes, [week_start().alias("week_start")])
    return m.select(
        "route_id",
        "source",
        "destination",
        "week_start",
        "total_trips",
        "delayed_trips",
        percent("delayed_trips", "total_trips").alias("delay_pct"),
        _mean_delay().alias("avg_delay_hr"),
    ).orderBy("route_id", "week_start")


def persistent_bottleneck_routes(trips: DataFrame, routes: DataFrame, pct: float = 40, hours: float = 6) -> DataFrame:
    """How often each known route is a bottleneck, month by month of departure.

    A route is a bottleneck in a month when, over that month's trips, its
    rounded delay rate exceeds ``pct`` and its rounded mean delay exceeds
    ``hours`` (the ``bottleneck_routes`` rule). Every route with trips is
    listed with its active months, bottleneck months and their share, so a
    route that is bad most months stands apart from one with a single bad month.
    """
    month = F.date_trunc("month", F.col("departure_time"))
    m = route_measures(trips, routes, [month.alias("_month")])
    flagged = m.withColumn(
        "_bad",
        (percent("delayed_trips", "total_trips") > F.lit(pct)) & (_mean_delay() > F.lit(hours)),
    )
    g = flagged.groupBy("route_id", "source", "destination").agg(
        F.count(F.lit(1)).alias("active_months"),
        F.count_if(F.col("_bad")).alias("bottleneck_months"),
        F.sum("total_trips").alias("total_trips"),
    )
    return g.select(
        "route_id",
        "source",
        "destination",
        "total_trips",
        "active_months",
        "bottleneck_months",
        percent("bottleneck_months", "active_months").alias("bottleneck_month_pct"),
    ).orderBy(*report_order("bottleneck_month_pct", "route_id"))


def corridor_delays(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Delay rate and mean delay per (source, destination) station pair.

    One corridor can carry several route ids; ``routes`` counts those used.
    Station names are compared exactly, and direction matters.
    """
    per_route = route_measures(trips, routes)
    m = per_route.groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("total_trips").alias("total_trips"),
        F.sum("delayed_trips").alias("delayed_trips"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_count").alias("delay_count"),
    )
    return m.select(
        "source",
        "destination",
        "routes",
        "total_trips",
        "delayed_trips",
        percent("delayed_trips", "total_trips").alias("delay_pct"),
        _mean_delay().alias("avg_delay_hr"),
    )


def distance_delay_correlation(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Pearson correlation between route distance and trip delay, over trips.

    Computed from exact per-route sufficient statistics: a route's distance is
    constant, so ``n``, the delay sum and the delay square sum per route give
    every trip-level moment. The moments are combined in 38-digit decimals so
    the centred sums suffer no cancellation; only the final ratio is a double.
    """
    per_route = route_measures(trips, routes).filter(F.col("distance_km").isNotNull())
    x = F.col("distance_km").cast(_EXACT)
    n_r = F.coalesce(F.col("delay_count"), F.lit(0)).cast(_EXACT)
    s_r = F.coalesce(F.col("delay_sum"), F.lit(0)).cast(_EXACT)
    q_r = F.coalesce(F.col("delay_sq_sum"), F.lit(0)).cast(_EXACT)
    zero = F.lit(0).cast(_EXACT)
    moments = per_route.agg(
        F.coalesce(F.sum(n_r), zero).alias("n"),
        F.coalesce(F.sum(n_r * x), zero).alias("sx"),
        F.coalesce(F.sum(n_r * x * x), zero).alias("sxx"),
        F.coalesce(F.sum(s_r), zero).alias("sy"),
        F.coalesce(F.sum(q_r), zero).alias("syy"),
        F.coalesce(F.sum(s_r * x), zero).alias("sxy"),
    )
    n, sx, sxx, sy, syy, sxy = (F.col(c) for c in ("n", "sx", "sxx", "sy", "syy", "sxy"))
    cov = n * sxy - sx * sy
    var_x = n * sxx - sx * sx
    var_y = n * syy - sy * sy
    r = cov.cast("double") / (F.sqrt(var_x.cast("double")) * F.sqrt(var_y.cast("double")))
    defined = (n >= 2) & (var_x > 0) & (var_y > 0)
    return moments.select(
        n.cast("long").alias("pairs"),
        F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("pearson_r"),
    )


def worst_trips_per_route(trips: DataFrame, routes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most delayed trips of every known route (ties by ``trip_id``).

    ``row_number() <= k`` becomes a partial ``WindowGroupLimit`` before the
    shuffle, so even a route carrying a large share of all trips ships only
    ``k`` rows per map task.
    """
    t = trip_delays(trips, ["route_id", "wagon_id", "departure_time"]).filter(F.col("delay_hr").isNotNull())
    known = t.join(routes.select("route_id"), "route_id", "left_semi")
    order = Window.partitionBy("route_id").orderBy(F.col("delay_hr").desc(), F.col("trip_id").asc())
    ranked = known.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
    return ranked.select(
        "route_id",
        F.col("position").cast("int"),
        "trip_id",
        "wagon_id",
        "departure_time",
        F.col("delay_hr").cast("int"),
    )


def approx_delay_quantiles_by_zone(
    trips: DataFrame, routes: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per zone.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation combines map-side and never holds a zone's delays in one task.
    Its rank error is at most ``trips / accuracy``.
    """
    t = trip_delays(trips, ["route_id"]).filter(F.col("delay_hr").isNotNull())
    z = t.join(routes.select("route_id", "zone"), "route_id", "inner")
    q = z.groupBy(title_label("zone").alias("zone")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("delay_hr", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "zone",
        "trips",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def approx_wagons_per_route(trips: DataFrame, routes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct wagons that ran on each known route.

    HyperLogLog++ sketches merge map-side; the estimate is capped by the exact
    trip count, which bounds it from above.
    """
    t = latest_trips(trips, ["route_id", "wagon_id"])
    per_route = t.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.approx_count_distinct("wagon_id", rsd).alias("_approx"),
    )
    known = per_route.join(routes.select("route_id"), "route_id", "left_semi")
    return known.select(
        "route_id",
        "total_trips",
        F.least(F.col("_approx"), F.col("total_trips")).cast("long").alias("approx_wagons"),
    )
