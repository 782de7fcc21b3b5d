"""How delay moves through time: along each wagon's trips, and from period to period on each route."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import delay_hours, percent
from railyard.operators.curation import latest_trips


def carried_over_delays(trips: DataFrame) -> DataFrame:
    """For every trip, the minutes of lateness its wagon brought along, and the trip that began them.

    What a trip carries on is what it brought along plus its own delay, less the
    time the wagon then stands, and never below 0. With ``s`` the running sum of
    these changes, that is ``s`` less its lowest value so far. Both are worked
    out within each month of a wagon and then carried from month to month, so
    no task sorts more than one month of a wagon's trips.
    """
    delay = delay_hours()
    t = latest_trips(trips, ["wagon_id", "departure_time", "arrival_time", "planned_duration_hrs", "actual_duration_hrs"])
    t = t.filter("wagon_id IS NOT NULL AND arrival_time > departure_time").withColumn("delay_hr", delay).filter("delay_hr IS NOT NULL")
    t = t.withColumn("month", F.date_trunc("month", "departure_time"))

    def change(order):
        """Delay of the trip before, less the standing time after it."""
        stood = F.greatest(F.timestamp_diff("MINUTE", F.lag("last_arrival").over(order), F.col("departure_time")), F.lit(0))
        return F.coalesce(60 * F.lag("last_delay").over(order).cast("long") - stood, F.lit(0))

    month = ["wagon_id", "month"]
    in_month = Window.partitionBy(*month).orderBy("departure_time", "trip_id")
    before = in_month.rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumns({"last_arrival": F.col("arrival_time"), "last_delay": F.col("delay_hr")}).withColumn("change", change(in_month))
    t = t.withColumn("sum", F.sum("change").over(in_month)).withColumn("lowest", F.min("sum").over(in_month))

    first = F.struct("departure_time", "trip_id")
    months = t.groupBy(*month).agg(
        F.min("departure_time").alias("departure_time"), F.max_by("arrival_time", first).alias("last_arrival"),
        F.max_by("delay_hr", first).alias("last_delay"), F.sum("change").alias("total"), F.min("sum").alias("month_lowest"),
    )
    by_month = Window.partitionBy("wagon_id").orderBy("month")
    months_before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    months = months.withColumn("into", change(by_month))
    months = months.withColumn("start", F.sum(F.col("into") + F.col("total")).over(by_month) - F.col("total"))
    months = months.withColumn("lowest_before", F.min(F.col("start") + F.col("month_lowest")).over(months_before))
    t = t.join(months.select(*month, "start", "lowest_before"), month)
    carried = F.col("sum") - F.least("lowest", F.col("lowest_before") - F.col("start"))
    t = t.withColumn("carried_minutes", carried).withColumn("on_time", F.when(F.col("carried_minutes") == 0, F.col("trip_id")))
    t = t.withColumn("origin", F.last("on_time", ignorenulls=True).over(before))

    last_on_time = t.filter("on_time IS NOT NULL").groupBy(*month).agg(F.max_by("trip_id", first).alias("on_time"))
    earlier = months.select(*month).join(last_on_time, month, "left")
    earlier = earlier.select(*month, F.last("on_time", ignorenulls=True).over(months_before).alias("earlier_origin"))
    origin = F.when(F.col("carried_minutes") > 0, F.coalesce("origin", "earlier_origin"))
    return t.join(earlier, month).select("trip_id", "wagon_id", "delay_hr", "carried_minutes", origin.alias("origin_trip_id"))


def _misfit(trips: np.ndarray, late: np.ndarray) -> np.ndarray:
    """Twice the negative log likelihood of so many late trips at their own rate."""
    surprise = lambda part: part * np.log(np.maximum(part, 1) / np.maximum(trips, 1))
    return -2 * (surprise(late) + surprise(trips - late))


def _divide(key: tuple, weeks: pa.Table) -> pa.Table:
    """The periods of one route with the lowest total cost, found from the best divisions of all shorter histories."""
    weeks = weeks.sort_by("week")
    trips, late = (np.concatenate([[0], np.cumsum(weeks[c].to_numpy())]) for c in ("trips", "delayed_trips"))
    extra = 4 * np.log(trips[-1] + 1)
    best, starts = np.zeros(len(trips)), np.zeros(len(trips), np.int64)
    best[0] = -extra  # the first period has no extra cost
    for end in range(1, len(trips)):
        costs = best[:end] + _misfit(trips[end] - trips[:end], late[end] - late[:end]) + extra
        starts[end] = costs.argmin()
        best[end] = costs[starts[end]]
    bounds = [len(trips) - 1]
    while bounds[-1]:
        bounds.append(int(starts[bounds[-1]]))
    bounds = np.array(bounds[::-1])
    return pa.table({
        "route_id": pa.array([key[0].as_py()] * (len(bounds) - 1), pa.string()),
        "first_week": weeks["week"].take(bounds[:-1]), "last_week": weeks["week"].take(bounds[1:] - 1),
        "trips": np.diff(trips[bounds]), "delayed_trips": np.diff(late[bounds]),
    })


def route_delay_periods(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Periods of steady delay rate for every known route, and whether each was worse or better than the last.

    A new period has to explain the route's weeks so much better that it pays
    its cost, 4 times the logarithm of the route's trips plus 1, so chance alone
    rarely starts one. Trips are counted per week first: one row for each week
    of a route is divided in one task.
    """
    latest = latest_trips(trips, ["route_id", "departure_time", "planned_duration_hrs", "actual_duration_hrs"])
    week = F.to_date(F.date_trunc("week", "departure_time")).alias("week")
    weeks = latest.filter(delay_hours().isNotNull()).groupBy("route_id", week).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(delay_hours() > 0).alias("delayed_trips")
    )
    known = weeks.join(routes.select("route_id"), "route_id", "left_semi")
    schema = "route_id string, first_week date, last_week date, trips bigint, delayed_trips bigint"
    in_order = Window.partitionBy("route_id").orderBy("first_week")
    # The sign of the difference of two rates, in whole numbers.
    rise = F.col("delayed_trips") * F.lag("trips").over(in_order) - F.lag("delayed_trips").over(in_order) * F.col("trips")
    return known.groupBy("route_id").applyInArrow(_divide, schema).select(
        "*", percent("delayed_trips", "trips").alias("delay_pct"), F.when(rise > 0, "worse").when(rise <= 0, "better").alias("change")
    )


def delay_rate_change_causes(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Each month's change in the fleet's delay rate, split into what every route adds to it.

    ``rate_effect`` is the part that comes from the route's own rate changing,
    ``traffic_effect`` the part from its share of all trips changing. All effects
    of a month add up to the change. Trips are first counted per route and month.
    """
    latest = latest_trips(trips, ["route_id", "departure_time", "planned_duration_hrs", "actual_duration_hrs"])
    month = F.trunc("departure_time", "month")
    counted = latest.groupBy("route_id", month.alias("month")).agg(
        F.count(F.lit(1)).cast("double").alias("trips"), F.count_if(delay_hours() > 0).cast("double").alias("late")
    ).join(routes.select("route_id").distinct(), "route_id", "left_semi")
    none = F.lit(0.0)
    now = counted.select("route_id", "month", "trips", "late", none.alias("trips_before"), none.alias("late_before"))
    before = counted.select("route_id", F.add_months("month", 1).alias("month"), none, none, "trips", "late")
    sums = ["trips", "late", "trips_before", "late_before"]
    pairs = now.union(before).groupBy("route_id", "month").agg(*(F.sum(c).alias(c) for c in sums))
    fleet = Window.partitionBy("month")
    pairs = pairs.withColumns({f"all_{c}": F.sum(c).over(fleet) for c in sums}).filter("all_trips > 0 AND all_trips_before > 0")

    def rate(late: str, trips: str) -> Column:
        return F.when(F.col(trips) > 0, 100 * F.col(late) / F.col(trips))

    rate_now, rate_before = rate("late", "trips"), rate("late_before", "trips_before")
    r1, r0 = F.coalesce(rate_now, rate_before), F.coalesce(rate_before, rate_now)
    s1, s0 = F.col("trips") / F.col("all_trips"), F.col("trips_before") / F.col("all_trips_before")
    both = rate("all_late", "all_trips") + rate("all_late_before", "all_trips_before")
    return pairs.select(
        F.year("month").alias("trip_year"), F.month("month").alias("trip_month"), "route_id",
        F.round((s0 + s1) / 2 * (r1 - r0), 6).alias("rate_effect"), F.round((s1 - s0) * (r0 + r1 - both) / 2, 6).alias("traffic_effect"),
    )
