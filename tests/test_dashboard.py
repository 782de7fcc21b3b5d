"""The dashboard's trip table keeps every trip, whatever is missing, and moves its wide rows seldom."""

from __future__ import annotations

from decimal import Decimal

from railyard.operators.dashboard import dashboard_trips
from tests.fixture import fleet, frame, ts


def _dashboard(t, trips=None):
    return dashboard_trips(t["wagons"], t["routes"], trips or t["trips"], t["cargo"], t["maintenance"])


def test_trips_without_wagon_route_or_cargo_stay(spark):
    rec = ts("2024-02-01 00:00:00")
    trips = frame(spark, "trips", [
        (1, "w1", "r1", ts("2024-01-01 00:00:00"), None, 3, None, "In Transit", ts("2024-01-01 01:00:00")),
        (1, "w1", "r1", ts("2024-01-01 00:00:00"), ts("2024-01-01 10:00:00"), 3, 10, "Delayed", rec),
        (2, "w1", None, ts("2024-01-01 11:30:00"), None, None, 12, "Delayed", rec),
        (2, "w1", None, ts("2024-01-01 11:30:00"), None, None, 12, "Delayed", rec),
        (3, "unknown", "unknown", ts("2024-01-02 00:00:00"), None, 4, 6, None, rec),
        (90, None, "r2", ts("2024-01-02 00:00:00"), ts("2024-01-02 05:00:00"), 5, 5, "On Time", rec),
        (91, None, "r2", ts("2024-01-03 00:00:00"), None, 5, 5, "On Time", rec),
    ])
    found = _dashboard(fleet(spark), trips).select("trip_id", "wagon_type", "zone", "delay_hr", "load_tons", "load_status", "idle_hours")
    assert sorted(map(tuple, found.collect())) == [
        (1, "BOXN", "North", 7, Decimal("60.00"), "optimal", None),
        (2, "BOXN", None, None, Decimal("42.00"), "optimal", 1.5),
        (3, None, None, 2, Decimal("61.00"), None, None),
        (90, None, "South", 0, None, None, None),
        (91, None, "South", 0, None, None, None),
    ]


def test_rows_are_not_dealt_by_trip_again_after_idle_times(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _dashboard(fleet(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above_idle_times = plan.split("Union")[0]
    assert "hashpartitioning(wagon_id" in above_idle_times and "hashpartitioning(trip_id" not in above_idle_times
