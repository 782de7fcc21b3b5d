"""Effects of routes, wagons and load classes equal a dense solution, and tell planted causes apart."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np

from railyard.operators.delay_drivers import delay_drivers
from tests.fixture import frame, ts

_DAY, _SEEN = ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")


def _fleet(rows):
    """Made-up trips (route, wagon, load in tons or None, delay) of wagons that carry 100 tons."""
    trips = [(i, wagon, route, _DAY, _SEEN, 10, 10 + delay, None, _SEEN) for i, (route, wagon, _, delay) in enumerate(rows)]
    cargo = [(i, i, "Coal", Decimal(load)) for i, (_, _, load, _) in enumerate(rows) if load]
    wagons = [(wagon, "FLAT", 100, None, None, None) for wagon in sorted({r[1] for r in rows} - {"stray"})]
    return trips, cargo, wagons


def _dense(rows):
    """Effects by the normal equations with one multiplier for each factor."""
    def load(row):
        return "unknown" if not row[2] or row[1] == "stray" else "overloaded" if row[2] > 100 else "underutilized" if row[2] < 70 else "optimal"

    named = [(("route", r[0]), ("wagon", r[1]), ("load", load(r))) for r in rows]
    levels = sorted({level for trip in named for level in trip})
    uses = np.array([[level in trip for level in levels] for trip in named], float)
    delay = np.array([r[3] for r in rows], float)
    fixed = np.array([[n * (level[0] == factor) for level, n in zip(levels, uses.sum(axis=0))] for factor in ("route", "wagon", "load")])
    system = np.block([[uses.T @ uses + 10 * np.eye(len(levels)), fixed.T], [fixed, np.zeros((3, 3))]])
    solution = np.linalg.lstsq(system, np.concatenate([uses.T @ (delay - delay.mean()), np.zeros(3)]), rcond=None)[0]
    return {level: (int(n), d / n, delay.mean() + x) for level, n, d, x in zip(levels, uses.sum(axis=0), uses.T @ delay, solution)}


def _check(spark, scratch, rows, repeated=()):
    trips, cargo, wagons = _fleet(rows)
    left_out = [(9001, None, "r1", *trips[0][3:]), (9002, "w1", None, *trips[0][3:]), (9003, "w1", "r1", _DAY, None, 5, None, None, _SEEN)]
    tables = (frame(spark, "trips", trips + left_out + trips[:5]), frame(spark, "cargo", cargo + cargo[:5]), frame(spark, "wagons", wagons))
    found = {(r.factor, r.level): r[2:] for r in delay_drivers(*tables, scratch).collect()}
    expected = _dense(rows)
    assert found.keys() == expected.keys()
    for level, values in expected.items():
        assert found[level][0] == values[0]
        assert np.allclose(found[level][1:], values[1:], atol=1e-5), (level, found[level], values)
    return found


def test_effects_equal_a_dense_solution(spark, scratch):
    dice = random.Random(3)
    rows = [(f"r{dice.randint(1, 9)}", dice.choice(["w1", "w1", "w2", "w3", "w4", "stray"]), dice.choice([None, 50, 80, 100, 130]), dice.randint(-5, 20)) for _ in range(400)]
    found = _check(spark, scratch, rows)
    means = [sum(v[0] * v[2] for k, v in found.items() if k[0] == factor) / len(rows) for factor in ("route", "wagon", "load")]
    assert np.allclose(means, means[0])


def test_wagons_that_hardly_share_routes(spark, scratch):
    rows = [(f"r{i % 6}", f"w{i % 6}" if i % 97 else "w0", 80, (i % 6) * 3 + i % 4) for i in range(1500)]
    _check(spark, scratch, rows)


def test_a_wagon_is_not_blamed_for_its_routes(spark, scratch):
    dice = random.Random(5)
    rows = []
    for _ in range(3000):
        wagon, bad_route = dice.choice([("unlucky", 0.9), ("slow", 0.1), ("w1", 0.3), ("w2", 0.5)])
        route = "bad" if dice.random() < bad_route else dice.choice(["r1", "r2"])
        rows.append((route, wagon, 80, 10 * (route == "bad") + 4 * (wagon == "slow") + dice.randint(-1, 1)))
    found = _check(spark, scratch, rows)
    assert found["wagon", "unlucky"][1] > found["wagon", "slow"][1]  # by its plain mean it looks worse
    assert found["wagon", "unlucky"][2] + 3.5 < found["wagon", "slow"][2]
    assert found["route", "bad"][2] > found["route", "r1"][2] + 9


def test_without_trips(spark, scratch):
    assert not delay_drivers(frame(spark, "trips", []), frame(spark, "cargo", []), frame(spark, "wagons", []), scratch).collect()
