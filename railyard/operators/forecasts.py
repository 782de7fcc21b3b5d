"""Forecast the coming 90 days for wagons and routes, and test each forecast on the 90 days before.

Time is cut into periods of 90 days that end on the newest day of the data.
Period 0 is the newest; a forecast made on the last day of period ``p`` may use
periods ``p`` and later numbers, which are older, and is right or wrong in
period ``p - 1``. A record belongs to the period in which it was written, not
in which its trip ran, so a forecast never knows more than people did that day.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import delay_hours, trim_space
from railyard.operators.curation import distinct_maintenance, latest_trips
from railyard.operators.loading import trip_load

PERIOD_DAYS = 90

_WAGON_HISTORY = ["trips", "late_trips", "overloads", "corrective", "preventive", "downtime"]


def _period(day: Column, today: Column) -> Column:
    """The number of the 90-day period that ``day`` lies in; negative after today."""
    return F.floor(F.datediff(today, day) / PERIOD_DAYS).cast("int")


def _trip_history(trips: DataFrame, cargo: DataFrame, wagons: DataFrame) -> DataFrame:
    """When each trip, and that it was late, first became known: ``wagon_id, day, trips, late_trips, overloads``.

    Both come from the first record that says so; later corrections are not looked at.
    """
    late = delay_hours() > 0
    first = trips.groupBy("trip_id").agg(
        F.min_by("wagon_id", "recorded_at").alias("wagon_id"), F.min("recorded_at").alias("known"),
        F.min(F.when(late, F.col("recorded_at"))).alias("known_late"),
    )
    full = F.col("total_load_tons") > F.col("capacity_tons")
    loaded = first.join(trip_load(cargo), "trip_id", "left").join(wagons.select("wagon_id", "capacity_tons"), "wagon_id")
    seen = F.explode(F.array(
        F.struct(F.to_date("known").alias("day"), F.lit(1).alias("trips"), F.lit(0).alias("late"), F.coalesce(full, F.lit(False)).cast("int").alias("over")),
        F.struct(F.to_date("known_late").alias("day"), F.lit(0).alias("trips"), F.lit(1).alias("late"), F.lit(0).alias("over")),
    ))
    return loaded.select("wagon_id", seen.alias("x")).select(
        "wagon_id", "x.day", F.col("x.trips").alias("trips"), F.col("x.late").alias("late_trips"), F.col("x.over").alias("overloads")
    ).filter("day IS NOT NULL")


def wagon_periods(wagons: DataFrame, trips: DataFrame, cargo: DataFrame, maintenance: DataFrame, periods: int = 9) -> DataFrame:
    """What was known of every wagon at the end of each period, and whether it needed corrective work in the next.

    Returns ``wagon_id``, ``period`` (0 to ``periods`` - 1), its last day
    ``as_of``, the array ``features``, and ``needed`` (null for period 0).
    """
    events = distinct_maintenance(maintenance, ["wagon_id", "maintenance_date", "maintenance_type", "downtime_days"])
    # One row: the newest day in the maintenance log.
    today = F.broadcast(events.agg(F.max("maintenance_date").alias("today")).filter("today IS NOT NULL"))
    kind = F.lower(trim_space("maintenance_type"))
    repairs = events.select(
        "wagon_id", F.col("maintenance_date").alias("day"), *[F.lit(0).alias(c) for c in _WAGON_HISTORY[:3]],
        F.coalesce((kind == "corrective").cast("int"), F.lit(0)).alias("corrective"),
        F.coalesce((kind == "preventive").cast("int"), F.lit(0)).alias("preventive"),
        F.coalesce("downtime_days", F.lit(0)).alias("downtime"),
    )
    runs = _trip_history(trips, cargo, wagons).select("*", *[F.lit(0).alias(c) for c in _WAGON_HISTORY[3:]])
    # All older periods count as one, so a wagon has few rows, however long its history.
    period = F.least(_period(F.col("day"), F.col("today")), F.lit(periods)).alias("period")
    counted = runs.unionByName(repairs).crossJoin(today).groupBy("wagon_id", period).agg(
        *[F.sum(c).alias(c) for c in _WAGON_HISTORY],
        F.max(F.when((F.col("corrective") + F.col("preventive")) > 0, F.col("day"))).alias("last_event"),
    ).filter("period >= 0")
    grid = wagons.select("wagon_id", "commissioning_date").crossJoin(today).withColumn("period", F.explode(F.sequence(F.lit(0), F.lit(periods))))
    rows = grid.join(counted, ["wagon_id", "period"], "left").fillna(0, _WAGON_HISTORY)

    oldest_first = Window.partitionBy("wagon_id").orderBy(F.desc("period"))
    as_of = F.date_sub("today", F.col("period") * PERIOD_DAYS)
    idle_days = F.datediff(as_of, F.max("last_event").over(oldest_first))
    age_days = F.greatest(F.datediff(as_of, "commissioning_date"), F.lit(0))
    features = [F.log1p(F.greatest(F.col(c), F.lit(0))) for c in _WAGON_HISTORY]
    features += [F.log1p(F.greatest(F.sum(c).over(oldest_first), F.lit(0))) for c in _WAGON_HISTORY]
    features += [F.coalesce(F.log1p(idle_days), F.lit(8.0)), idle_days.isNull().cast("double")]
    features += [F.coalesce(F.log1p(age_days), F.lit(8.0)), age_days.isNull().cast("double")]
    return rows.select(
        "wagon_id", "period", as_of.alias("as_of"), F.array(*[f.cast("double") for f in features]).alias("features"),
        (F.lead("corrective").over(oldest_first) > 0).alias("needed"),
    ).filter(F.col("period") < periods)


def _need_probability(rows: DataFrame, period: int) -> DataFrame:
    """The chance of corrective work after ``period`` for its rows, learned from older periods whose outcome was known by then."""
    known = rows.filter(F.col("period") > period).select(F.col("needed").cast("double").alias("label"), array_to_vector("features").alias("features"))
    needed, total = known.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    asked = rows.filter(F.col("period") == period)
    if not 0 < needed < total:
        return asked.withColumn("need_probability", F.lit((needed + 1) / (total + 2)))
    model = LogisticRegression(regParam=0.003, maxIter=60).fit(known)
    scored = model.transform(asked.withColumn("features", array_to_vector("features")))
    return scored.withColumn("need_probability", vector_to_array("probability")[1])


def wagon_maintenance_forecast(
    wagons: DataFrame, trips: DataFrame, cargo: DataFrame, maintenance: DataFrame, periods: int = 9
) -> DataFrame:
    """The chance that each wagon needs corrective maintenance in the coming 90 days.

    Every wagon has a row for today, the newest day in the maintenance log, and
    one for a forecast made 90 days earlier, with ``needed`` telling how it came
    out. Each is learned from up to ``periods`` - 1 earlier periods. Without a
    period in which some wagons needed work and others did not, all get the same
    chance. An empty maintenance log has no newest day, and so no forecast.
    """
    rows = wagon_periods(wagons, trips, cargo, maintenance, periods).checkpoint()  # small, and read several times
    now, before = (_need_probability(rows, period) for period in (0, 1))
    columns = ["wagon_id", "as_of", "need_probability"]
    return now.select(*columns, F.lit(None).cast("boolean").alias("needed")).union(before.select(*columns, "needed"))


def _delay_counts(trips: DataFrame) -> DataFrame:
    """Trips with a known delay per route, and how many of them were late, from the latest record of each trip."""
    delay = delay_hours()
    latest = latest_trips(trips, ["route_id", "planned_duration_hrs", "actual_duration_hrs"])
    return latest.filter(delay.isNotNull()).groupBy("route_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(delay > 0).alias("d"))


def pulled_rates(counts: DataFrame) -> tuple[DataFrame, float]:
    """Each route's share of late trips, pulled towards the fleet's, as ``route_id, rate``; and the fleet's share.

    A route's share is pulled as if it had further trips at the fleet's rate.
    How many follows from how much routes differ beyond what chance explains:
    if chance explains all of it, every route gets the fleet's rate.
    """
    n, d = F.col("n").cast("double"), F.col("d").cast("double")
    trips, late, squares, shares, routes = counts.agg(
        *[F.coalesce(F.sum(x), F.lit(0.0)) for x in (n, d, n * n, d * d / n)], F.count(F.lit(1))
    ).first()
    fleet = (late + 1) / (trips + 2)
    by_chance = fleet * (1 - fleet)
    differences = shares - 2 * fleet * late + fleet * fleet * trips - (routes - 1) * by_chance
    if routes < 2 or differences <= 0:
        return counts.select("route_id", F.lit(fleet).alias("rate")), fleet
    weight = by_chance * (trips - squares / trips) / differences
    return counts.select("route_id", ((d + weight * fleet) / (n + weight)).alias("rate")), fleet


def route_delay_forecast(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """The percentage of late trips to expect on every route in the coming 90 days.

    Every route has a row for today, the day of the latest departure, and one
    for a forecast made 90 days earlier, with the trips that followed and how
    many percent of them were late. Only records written by the day of the
    forecast count towards it. Without any, a route is expected to be late half
    of the time; without trips at all there is no today, and no forecast.
    """
    today = trips.agg(F.to_date(F.max("departure_time")).alias("today")).first()["today"]
    names = routes.select("route_id")
    nothing = [F.lit(None).cast("long").alias("trips"), F.lit(None).cast("double").alias("actual_delay_pct")]
    forecasts = []
    for days_ago in (0, PERIOD_DAYS):
        as_of = F.date_sub(F.lit(today).cast("date"), days_ago)
        rates, fleet = pulled_rates(_delay_counts(trips.filter(F.to_date("recorded_at") <= as_of)))
        expected = 100 * F.coalesce("rate", F.lit(fleet))
        forecasts.append(names.join(rates, "route_id", "left").select("route_id", as_of.alias("as_of"), expected.alias("expected_delay_pct")))
    start = F.date_sub(F.lit(today).cast("date"), PERIOD_DAYS)
    delay, day = delay_hours(), F.to_date("departure_time")
    latest = latest_trips(trips, ["route_id", "departure_time", "planned_duration_hrs", "actual_duration_hrs"])
    outcome = latest.filter((day > start) & delay.isNotNull()).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("trips"), (100 * F.count_if(delay > 0) / F.count(F.lit(1))).alias("actual_delay_pct")
    )
    checked = forecasts[1].join(outcome, "route_id", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    return forecasts[0].select("*", *nothing).union(checked.select("route_id", "as_of", "expected_delay_pct", "trips", "actual_delay_pct")).filter("as_of IS NOT NULL")
