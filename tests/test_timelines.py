"""Wagons over time, on the small built fleet: touching trips, events without trips, fuller wagons."""

from __future__ import annotations

from decimal import Decimal

import pytest

from railyard.operators import health, loading, timelines
from tests.fixture import d, fleet, frame, ts


@pytest.fixture(scope="module")
def t(spark):
    return fleet(spark)


def _trip(trip_id, wagon, start, end, planned=5, actual=5):
    return (trip_id, wagon, "r1", ts(start), ts(end), planned, actual, "On Time", ts("2024-06-01 00:00:00"))


def test_conflicts_of_trips_and_maintenance(spark):
    trips = frame(spark, "trips", [
        _trip(9, "w1", "2024-01-01 08:00:00", "2024-01-03 10:00:00"),
        _trip(10, "w1", "2024-01-03 09:58:30", "2024-01-04 00:00:00"),
        _trip(11, "w1", "2024-01-04 00:00:00", "2024-01-05 06:00:00"),  # starts as the one before ends
        _trip(12, "w2", "2024-01-01 08:00:00", "2024-01-01 09:00:00"),
        _trip(13, "w2", "2024-01-01 08:00:00", "2024-01-01 09:00:00"),
        _trip(14, None, "2024-01-01 08:00:00", "2024-01-01 09:00:00"),
        _trip(15, None, "2024-01-01 08:00:00", "2024-01-01 09:00:00"),
    ])
    events = frame(spark, "maintenance", [
        ("m1", "w1", d("2024-01-05"), "Preventive", 2, None),
        ("m2", "w1", d("2024-01-05"), "Preventive", None, None),
        ("m3", "w1", d("2024-01-06"), "Corrective", 1, None),
    ])
    found = timelines.wagon_timeline_conflicts(trips, events).select("trip_id", "conflict", "other_id", "overlap_start", "overlap_minutes")
    assert sorted(map(tuple, found.collect())) == [
        (9, "trip", "10", ts("2024-01-03 09:58:30"), 1),
        (11, "maintenance", "m1", ts("2024-01-05 00:00:00"), 360),
        (12, "trip", "13", ts("2024-01-01 08:00:00"), 60),
    ]


def test_history_keeps_each_record_once(t):
    rows = {(r.trip_id, r.is_current): r for r in timelines.trip_record_history(t["trips"]).collect()}
    assert len(rows) == 7
    assert rows[1, False].valid_to == rows[1, True].recorded_at and rows[1, False].changed_columns == []
    assert rows[1, True].changed_columns == ["arrival_time", "actual_duration_hrs", "trip_status"]


def test_availability_adds_up_and_starts_with_commissioning(spark, t):
    wagons = frame(spark, "wagons", [
        ("w1", "BOXN", 60, None, "Active", None), ("w2", " boxn", 60, d("2024-01-03"), "Active", 2), ("w3", "FLAT", 60, d("2030-01-01"), "Active", 0),
    ])
    rows = timelines.fleet_daily_availability(wagons, t["trips"], t["maintenance"]).collect()
    assert all(r.fleet == r.running + r.in_maintenance + r.idle for r in rows)
    boxn = sorted((r.day.day, r.fleet, r.running) for r in rows if r.wagon_type == "BOXN")
    assert boxn == [(1, 1, 1), (2, 1, 1), (3, 2, 0), (4, 2, 0), (5, 2, 1)]
    assert [r.fleet for r in rows if r.wagon_type == "FLAT"] == [0] * 5


def test_maintenance_effect_needs_trips_on_both_sides(spark):
    trips = frame(spark, "trips", [
        _trip(1, "w1", "2024-01-02 00:00:00", "2024-01-02 09:00:00", 5, 9),
        _trip(2, "w1", "2024-04-01 00:00:00", "2024-04-01 04:00:00", 5, 4),
        _trip(3, "w1", "2024-04-03 00:00:00", "2024-04-03 04:00:00", 5, 4),
    ])
    events = frame(spark, "maintenance", [
        ("m1", "w1", d("2024-04-01"), " preventive", 2, None),  # the first trip is 90 days before; the second falls into the downtime
        ("m2", "w1", d("2024-04-02"), "Corrective", 2, None),
        ("m3", None, d("2024-04-02"), "Corrective", 2, None),
    ])
    assert [tuple(r) for r in health.maintenance_effect_on_delays(trips, events).collect()] == [("Preventive", 1, 4.0, -1.0, 100.0, 0.0)]


def test_consolidation_fills_the_largest_wagons_first(spark, t):
    wagons = frame(spark, "wagons", [(f"w{i}", "FLAT", size, None, "Active", None) for i, size in enumerate([60, 30, 30, 0])])
    trips = frame(spark, "trips", [_trip(i, f"w{i}", f"2024-01-01 0{i}:00:00", "2024-01-02 00:00:00") for i in range(4)])
    def saved(*loads):
        cargo = frame(spark, "cargo", [(i, i, "Coal", Decimal(load)) for i, load in enumerate(loads)])
        return [tuple(r) for r in loading.underload_consolidation(trips, cargo, wagons, t["routes"]).collect()]
    assert saved("20.00", "20.00", "20.00", "9.00") == [("r1", 3, 1, 2, 66.67)]
    assert saved("20.00", "20.00", "20.01", "9.00") == [("r1", 3, 2, 1, 33.33)]
    assert saved("99.00", "99.00", "99.00", "9.00") == [("r1", 3, 3, 0, 0.0)]
