"""Empty wagon plans on made-up networks cover every shortage over the fewest kilometres."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from railyard.operators.empty_moves import cheapest_flow, empty_wagon_flow_plan, station_balances
from railyard.operators.network import undirected_distances
from railyard.plans import analyses
from railyard.sources.tables import read_table
from tests.fixture import frame, ts


def _brute_force(supply, demand, cost):
    """Least cost when single wagons are dealt to single shortages in every order."""
    senders = [i for i, n in enumerate(supply) for _ in range(n)]
    receivers = [j for j, n in enumerate(demand) for _ in range(n)]
    return min(sum(cost[i, j] for i, j in zip(senders, order)) for order in itertools.permutations(receivers))


def test_flow_costs_as_little_as_the_best_of_all():
    dice = np.random.default_rng(3)
    for _ in range(150):
        senders, receivers, wagons = dice.integers(1, 5), dice.integers(1, 5), dice.integers(4, 8)
        supply = np.bincount(dice.integers(0, senders, wagons), minlength=senders)
        demand = np.bincount(dice.integers(0, receivers, wagons), minlength=receivers)
        cost = dice.integers(0, 12, (senders, receivers))
        flow = cheapest_flow(supply, demand, cost)
        assert (flow >= 0).all() and (flow.sum(1) == supply).all() and (flow.sum(0) == demand).all()
        assert (flow * cost).sum() == _brute_force(supply, demand, cost)


def _routes(spark, *links):
    return frame(spark, "routes", [(f"r{i}", a, b, km, "North") for i, (a, b, km) in enumerate(links)])


def test_distances_go_both_ways_over_known_lengths(spark):
    routes = _routes(spark, ("A", "B", 5), ("C", "B", 2), ("C", "D", 0), ("A", "D", 9), ("D", "E", None), ("E", "F", -1), ("G", "G", 4))
    found = {(r[0], r[1]): r[2] for r in undirected_distances(routes).collect()}
    assert found["A", "D"] == found["D", "A"] == 7 and found["A", "A"] == 0 and found["G", "G"] == 0
    assert {station for pair in found for station in pair} == set("ABCDG") and len(found) == 17


def test_plan_by_month(spark):
    routes = _routes(spark, ("A", "B", 5), ("B", "C", 3), ("A", "C", 20), ("A", "X", None))
    def trip(i, route, month, arrived=True):
        day = f"2024-0{month}-02 08:00:00"
        return (i, "w1", route, ts(day), ts("2024-09-01 00:00:00") if arrived else None, 5, 5, None, ts("2024-09-02 00:00:00"))
    trips = frame(spark, "trips", [
        trip(1, "r0", 1), trip(2, "r1", 1), trip(2, "r1", 1),  # A to C over B: one wagon comes back
        trip(3, "r2", 1), trip(4, "r2", 1, arrived=False), trip(5, "r3", 1), trip(6, "R0", 1), trip(7, None, 1),
        trip(8, "r0", 2), trip(9, "r0", 2),
    ])
    plan = sorted(map(tuple, empty_wagon_flow_plan(trips, routes).collect()))
    assert plan == [(2024, 1, "C", "A", 2, 8), (2024, 2, "B", "A", 2, 5)]
    assert empty_wagon_flow_plan(trips.limit(0), routes).collect() == []


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_plan_settles_every_station(spark, data_root, sample):
    data_dir = os.path.join(data_root, sample)
    balances = {(r[0], r[1], r[2]): r[3] for r in station_balances(*(read_table(spark, data_dir, t) for t in ("trips", "routes"))).collect()}
    assert balances
    for move in analyses.empty_wagon_flow_plan(spark, data_dir).collect():
        balances[move.trip_year, move.trip_month, move.from_station] -= move.wagons
        balances[move.trip_year, move.trip_month, move.to_station] += move.wagons
        assert move.wagons > 0
    assert not any(balances.values())
