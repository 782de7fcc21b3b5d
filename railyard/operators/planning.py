"""Fleet planning: propose moving under-used active wagons to high-demand routes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import trim_space, upper_label
from railyard.operators.curation import latest_trips
from railyard.operators.ranking import rank_globally


def _positions_within(df: DataFrame, group: str, order: list[F.Column]) -> DataFrame:
    """0-based ``slot`` of each row inside its ``group`` in ``order``, without a per-group sort."""
    ranked = rank_globally(df, order, position_col="_g", within=[group])
    return ranked.withColumn("slot", F.col("_g") - 1).drop("_g")


def wagon_reallocation_plan(
    wagons: DataFrame, trips: DataFrame, routes: DataFrame, low: str = "0.8", top_share: float = 0.25
) -> DataFrame:
    """Pair under-used active wagons with the busiest routes that use their wagon type.

    * Under-used: active wagons whose trip count is at most ``low`` times the
      mean trip count of active wagons (wagons without trips count as 0).
    * Demand of a route: its trips per distinct wagon that ran it; the top
      ``top_share`` of known routes by demand are the high-demand routes.
    * Each high-demand route is assigned the wagon type that ran it most.
      Within a wagon type, under-used wagons (fewest trips first) are dealt
      round-robin over that type's high-demand routes (highest demand first),
      through an equi-join on ``slot mod routes_of_type``.

    Returns one proposal per under-used wagon whose type has a high-demand
    route: ``wagon_id, wagon_type, current_trips, to_route_id, route_demand``.
    """
    t = latest_trips(trips, ["wagon_id", "route_id"]).filter(F.col("wagon_id").isNotNull())
    w = wagons.select("wagon_id", upper_label("wagon_type").alias("wagon_type"), "status")
    active = w.filter(F.lower(trim_space("status")) == "active").drop("status")
    per_wagon = t.groupBy("wagon_id").agg(F.count(F.lit(1)).alias("trips"))
    usage = active.join(per_wagon, "wagon_id", "left").withColumn("current_trips", F.coalesce(F.col("trips"), F.lit(0)))
    mean = usage.agg(F.sum("current_trips").alias("_s"), F.count(F.lit(1)).alias("_n"))
    # The mean is a single-row aggregate; the comparison is exact in decimals.
    under = usage.crossJoin(F.broadcast(mean)).filter(
        (F.col("current_trips") * F.col("_n")).cast("decimal(30,0)") <= F.col("_s") * F.lit(Decimal(str(low)))
    ).select("wagon_id", "wagon_type", "current_trips")

    known = t.join(routes.select("route_id"), "route_id", "left_semi")
    demand = known.groupBy("route_id").agg(
        (F.count(F.lit(1)) / F.countDistinct("wagon_id")).alias("route_demand")
    )
    cutoff = demand.agg(F.percentile_approx("route_demand", 1.0 - top_share, 10_000).alias("_cut"))
    busy = demand.crossJoin(F.broadcast(cutoff)).filter(F.col("route_demand") >= F.col("_cut")).drop("_cut")
    type_use = known.join(w.select("wagon_id", "wagon_type"), "wagon_id").groupBy("route_id", "wagon_type").agg(
        F.count(F.lit(1)).alias("_n")
    )
    main_type = type_use.groupBy("route_id").agg(F.max_by("wagon_type", F.struct("_n", "wagon_type")).alias("wagon_type"))
    targets = busy.join(main_type, "route_id")
    # High-demand routes are a subset of the fixed route table: bounded, so ordinary windows suffice.
    by_type = Window.partitionBy("wagon_type").orderBy(F.col("route_demand").desc(), F.col("route_id"))
    targets = targets.withColumn("_route_slot", F.row_number().over(by_type) - 1).withColumn(
        "_routes_of_type", F.count(F.lit(1)).over(Window.partitionBy("wagon_type"))
    )
    route_counts = targets.select("wagon_type", "_routes_of_type").distinct()
    slotted = _positions_within(under, "wagon_type", [F.col("current_trips"), F.col("wagon_id")]).join(
        F.broadcast(route_counts), "wagon_type"
    )
    slotted = slotted.withColumn("_route_slot", F.pmod(F.col("slot"), F.col("_routes_of_type")))
    plan = slotted.join(targets.drop("_routes_of_type"), ["wagon_type", "_route_slot"])
    return plan.select(
        "wagon_id", "wagon_type", F.col("current_trips").cast("long"), F.col("route_id").alias("to_route_id"), "route_demand"
    )
