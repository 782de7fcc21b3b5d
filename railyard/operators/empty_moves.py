"""Plan empty wagon moves: who sends how many wagons where, over the fewest kilometres.

Trips are summed to one balance per month and station before anything else, so
what is left to plan does not grow with the trip log. Each month is a
transportation problem of its own and solved in one task, from the distances
between its stations with too many and too few wagons.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.curation import latest_trips
from railyard.operators.network import usable_links, undirected_distances

_PLAN = "trip_year int, trip_month int, from_station string, to_station string, wagons bigint, distance_km bigint"
_OUT_OF_REACH = 1 << 50


def cheapest_flow(supply: np.ndarray, demand: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How much each source sends to each target, at the least total cost.

    ``supply`` and ``demand`` have the same sum. Goods go out along one cheapest
    path after another, which may take back earlier decisions; prices for
    sources and targets keep all remaining costs at zero or above, so each path
    is found by settling the nearest target next.
    """
    supply, demand, flow = supply.copy(), demand.copy(), np.zeros(cost.shape, np.int64)
    left = cost - cost.min(axis=0, initial=_OUT_OF_REACH)  # costs less the prices
    while supply.any():
        open_sources = np.flatnonzero(supply)
        source_at = np.where(supply > 0, 0, _OUT_OF_REACH)
        came_from = open_sources[left[open_sources].argmin(axis=0)]
        target_at, settled, via = left[came_from, np.arange(len(demand))].copy(), np.zeros(len(demand), bool), {}
        while True:
            target = int(np.where(settled, _OUT_OF_REACH * 2, target_at).argmin())
            if demand[target]:
                break
            settled[target] = True
            for source in np.flatnonzero((flow[:, target] > 0) & (source_at == _OUT_OF_REACH)):
                source_at[source], via[source] = target_at[target], target
                further = target_at[target] + left[source]
                nearer = ~settled & (further < target_at)
                target_at[nearer], came_from[nearer] = further[nearer], source
        reached = target_at[target]
        path, source = [(came_from[target], target)], came_from[target]
        while source in via:
            path += [(source, via[source]), (came_from[via[source]], via[source])]
            source = came_from[via[source]]
        amount = min(supply[source], demand[target], *(flow[step] for step in path[1::2]))
        for i, step in enumerate(path):
            flow[step] += -amount if i % 2 else amount
        supply[source] -= amount
        demand[target] -= amount
        left -= np.maximum(reached - source_at, 0)[:, None]
        left += np.where(settled, reached - target_at, 0)[None, :]
    return flow


def _plan_month(key: tuple, pairs: pa.Table) -> pa.Table:
    senders, row = np.unique(pairs["from_station"].to_pylist(), return_inverse=True)
    receivers, column = np.unique(pairs["to_station"].to_pylist(), return_inverse=True)
    cost = np.full((len(senders), len(receivers)), _OUT_OF_REACH, np.int64)
    cost[row, column] = pairs["distance_km"].to_numpy()
    supply, demand = np.zeros(len(senders), np.int64), np.zeros(len(receivers), np.int64)
    supply[row], demand[column] = pairs["surplus"].to_numpy(), pairs["shortage"].to_numpy()
    flow = cheapest_flow(supply, demand, cost)
    sender, receiver = np.nonzero(flow)
    year, month = (pa.array([part.as_py()] * len(sender), pa.int32()) for part in key)
    return pa.table({
        "trip_year": year, "trip_month": month,
        "from_station": pa.array(senders[sender].tolist(), pa.string()), "to_station": pa.array(receivers[receiver].tolist(), pa.string()),
        "wagons": flow[sender, receiver], "distance_km": cost[sender, receiver],
    })


def station_balances(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Per calendar month of departure and station: arrivals less departures of finished trips, where not 0."""
    finished = latest_trips(trips, ["route_id", "departure_time", "arrival_time"]).filter("arrival_time IS NOT NULL")
    month = [F.year("departure_time").alias("trip_year"), F.month("departure_time").alias("trip_month")]
    runs = finished.groupBy("route_id", *month).agg(F.count(F.lit(1)).alias("runs"))
    linked = runs.join(usable_links(routes), "route_id")
    ends = F.explode(F.array(
        F.struct(F.col("destination").alias("station"), F.col("runs").alias("wagons")),
        F.struct(F.col("source").alias("station"), (-F.col("runs")).alias("wagons")),
    ))
    balances = linked.select("trip_year", "trip_month", ends.alias("end")).groupBy("trip_year", "trip_month", "end.station")
    return balances.agg(F.sum("end.wagons").alias("balance")).filter("balance <> 0")


def empty_wagon_flow_plan(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Per month, the moves from stations with spare wagons to those short of them that add up to the fewest kilometres.

    Wagons go along routes of known length, in both directions. Every station
    ends the month as it began; months in which all do so anyway have no rows.
    """
    balances = station_balances(trips, routes)
    month = ["trip_year", "trip_month"]
    spare = balances.filter("balance > 0").select(*month, F.col("station").alias("from_station"), F.col("balance").alias("surplus"))
    short = balances.filter("balance < 0").select(*month, F.col("station").alias("to_station"), (-F.col("balance")).alias("shortage"))
    pairs = spare.join(undirected_distances(routes), "from_station").join(short, [*month, "to_station"])
    return pairs.groupBy(*month).applyInArrow(_plan_month, _PLAN)
