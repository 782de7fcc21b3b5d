"""Carried delays, steady periods and route closures equal plain loops over made-up trips and networks."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

from railyard.operators.delay_history import carried_over_delays, route_delay_periods
from railyard.operators.network import route_closure_impact
from tests.fixture import frame, ts


def _trip(trip_id, wagon, route, start, hours, planned, recorded="2025-01-01 00:00:00"):
    end = start + dt.timedelta(hours=hours, minutes=trip_id % 3)
    return (trip_id, wagon, route, start, end, planned, hours, None, ts(recorded))


def test_carried_delays_equal_a_loop_over_each_wagon(spark):
    dice, rows = random.Random(4), []
    for wagon in ("w1", "w2", "w3"):
        now = ts("2024-01-20 00:00:00")
        for _ in range(120):
            rows.append(_trip(len(rows) * 7 % 1009, wagon, "r1", now, dice.randint(1, 30), dice.randint(1, 26)))
            now += dt.timedelta(minutes=dice.choice([0, 0, 90, 600, 3000, 50_000 if dice.random() < 0.1 else 2000]))
    expected = set()
    for wagon in ("w1", "w2", "w3"):
        before, carried, origin = None, 0, None
        for row in sorted((r for r in rows if r[1] == wagon), key=lambda r: (r[3], r[0])):
            if before:
                stood = max(0, (row[3] - before[4]) // dt.timedelta(minutes=1))
                origin = origin if carried else before[0]
                carried = max(0, carried + 60 * (before[6] - before[5]) - stood)
            expected.add((row[0], wagon, row[6] - row[5], carried, origin if carried else None))
            before = row
    left_out = [(2000, None, *rows[0][2:]), (2001, "w1", "r1", rows[5][3], None, 5, None, None, rows[0][8]), (2002, "w1", "r1", rows[5][3], rows[5][3], 5, 9, None, rows[0][8])]
    found = carried_over_delays(frame(spark, "trips", rows + left_out + rows[:4])).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert len({r.carried_minutes for r in found}) > 20


def _cost(periods, total):
    part = lambda x, n: x * math.log(x / n) if x else 0
    return sum(-2 * (part(d, n) + part(n - d, n)) for n, d in periods) + 4 * math.log(total + 1) * (len(periods) - 1)


def _weeks(route, rates, first_id=0):
    """Trips of consecutive weeks, ``rates`` giving (trips, late ones) for each."""
    rows = []
    for week, (n, late) in enumerate(rates):
        for i in range(n):
            start = ts("2024-01-01 00:00:00") + dt.timedelta(days=7 * week + i % 7)
            rows.append(_trip(first_id + len(rows), "w1", route, start, 6 if i < late else 5, 5))
    return rows


def test_periods_cost_as_little_as_any_division(spark):
    dice, expected, rows = random.Random(8), {}, []
    for route in range(12):
        weeks = [(n := dice.randint(1, 40), dice.randint(0, n) if dice.random() < 0.3 else int(n * [0.1, 0.9][i > 4])) for i in range(9)]
        rows += _weeks(f"r{route}", weeks, 10_000 * route)
        total, costs = sum(n for n, _ in weeks), []
        for cuts in itertools.product([0, 1], repeat=8):
            bounds = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], 9]
            costs.append(_cost([tuple(map(sum, zip(*weeks[a:b]))) for a, b in itertools.pairwise(bounds)], total))
        expected[f"r{route}"] = min(costs), total
    routes = frame(spark, "routes", [(r, "A", "B", 5, "North") for r in expected])
    found = {}
    for row in sorted(route_delay_periods(frame(spark, "trips", rows), routes).collect(), key=lambda r: r.first_week):
        found.setdefault(row.route_id, []).append((row.trips, row.delayed_trips))
    assert found.keys() == expected.keys()
    for route, (cost, total) in expected.items():
        assert math.isclose(_cost(found[route], total), cost, abs_tol=1e-9) and sum(n for n, _ in found[route]) == total


def test_finds_when_a_route_turned_bad_and_recovered(spark):
    rows = _weeks("bad", [(20, 2)] * 10 + [(20, 15)] * 10 + [(20, 3)] * 10) + _weeks("steady", [(20, 7), (20, 5)] * 15, 5000) + _weeks("unknown", [(3, 1)], 9000)
    routes = frame(spark, "routes", [("bad", "A", "B", 5, "North"), ("steady", "A", "B", 5, "North")])
    found = sorted(map(tuple, route_delay_periods(frame(spark, "trips", rows), routes).collect()))
    week = lambda i: dt.date(2024, 1, 1) + dt.timedelta(days=7 * i)
    assert found == [
        ("bad", week(0), week(9), 200, 20, 10.0, None), ("bad", week(10), week(19), 200, 150, 75.0, "worse"),
        ("bad", week(20), week(29), 200, 30, 15.0, "better"), ("steady", week(0), week(29), 600, 180, 30.0, None),
    ]


def _closed(links, closed):
    """Cut-off stations and detour of a closure, by removing the link and searching again."""
    stations = {s for _, a, b, _ in links for s in (a, b)}
    def distances(start, known_only):
        best = {start: 0}
        for _ in stations:
            for route, a, b, km in links:
                if route != closed[0] and (not known_only or (km is not None and km >= 0)):
                    for x, y in ((a, b), (b, a)):
                        if x in best:
                            best[y] = min(best.get(y, math.inf), best[x] + (km if known_only else 0))
        return best
    near, far = distances(closed[1], False), distances(closed[2], False)
    return (0 if closed[2] in near else min(len(near), len(far))), distances(closed[1], True).get(closed[2])


def test_closures_equal_removing_each_route_in_turn(spark):
    dice = random.Random(6)
    links = [(f"r{i}", *dice.choices("ABCDEFGHIJKLMN", k=2), dice.choice([None, -1, 0, 3, 5, 9, 20])) for i in range(17)]
    links += [("p1", "X", "Y", 4), ("p2", "Y", "X", 7), ("loop", "X", "X", 2)]
    routes = frame(spark, "routes", [(*link, "North") for link in links])
    trips = frame(spark, "trips", [_trip(i, "w1", "r1" if i else "R1", ts("2024-01-01 00:00:00"), 5, 5) for i in range(4)] * 2)
    rows = route_closure_impact(routes, trips).collect()
    found = {r.route_id: (r.stations_cut_off, r.detour_km) for r in rows}
    assert found == {link[0]: _closed(links, link) for link in links}
    assert any(cut for cut, _ in found.values()) and {r.route_id: r.trips for r in rows if r.trips} == {"r1": 3}
