"""Hand-computed answers on the small fixture: NULLs, ties, bounds, copies and corrections."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from railyard.functions import percent, round_ratio
from railyard.operators import curation, delays, health, idle, loading, maintenance, quality, utilization
from railyard.operators.profiling import flag_duplicates
from tests.fixture import fleet, frame


@pytest.fixture(scope="module")
def t(spark):
    return fleet(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def by_key(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_latest_record_per_trip(t):
    latest = curation.latest_trips(t["trips"])
    assert latest.count() == 6
    assert by_key(latest, "trip_id", "trip_status")[1] == ("Delayed",)


def test_trips_per_wagon_keeps_null_group(t):
    assert by_key(utilization.trips_per_wagon(t["trips"]), "wagon_id", "total_trips") == {
        "w1": (3,), "w2": (2,), None: (1,)
    }


def test_idle_time_truncates_and_breaks_ties_by_trip_id(t):
    got = by_key(idle.wagon_idle_time(t["trips"]), "wagon_id", "avg_idle_hrs", "max_idle_hrs")
    assert got == {"w1": (0.0, 1), "w2": (-6.0, -6)}


def test_fractional_gaps(t):
    got = by_key(idle.trip_idle_gaps(t["trips"]), "trip_id", "idle_hours")
    assert got[2][0] == pytest.approx(4 / 3)
    assert got[3][0] == pytest.approx(-4 / 3)
    assert got[5][0] == pytest.approx(-6.0)
    assert got[1][0] is None and got[4][0] is None and got[6][0] is None


def test_split_timelines_match_plain_lag(spark, t):
    """Bucketed previous-arrival equals a plain per-wagon lag, for any bucket size."""
    from pyspark.sql import Window

    latest = curation.latest_trips(t["trips"])
    plain = latest.withColumn(
        "p", F.lag("arrival_time").over(Window.partitionBy("wagon_id").orderBy("departure_time", "trip_id"))
    )
    expected = by_key(plain, "trip_id", "p")
    for unit in ("hour", "day", "month", "year"):
        assert by_key(idle.with_previous_arrival(latest, unit), "trip_id", "previous_arrival") == expected


def test_active_wagons_ignore_status_case(t):
    got = by_key(utilization.active_wagon_usage(t["wagons"], t["trips"]), "wagon_id", "total_trips")
    assert got == {"w1": (3,), "w2": (2,), "w3": (0,)}


def test_route_delays(t):
    got = by_key(
        delays.route_delays(t["trips"], t["routes"]),
        "route_id", "total_trips", "delay_trips", "delay_percentage", "avg_delay_hr", "max_delay_hr",
    )
    assert got == {"r1": (2, 2, 100.0, 7.5, 8), "r2": (3, 0, 0.0, -1.0, 0)}


def test_zone_labels_are_normalised(t):
    got = by_key(delays.zone_delays(t["trips"], t["routes"]), "zone", "total_trips")
    assert got == {"North": (2,), "South": (3,)}


def test_load_classes_on_exact_bounds(t):
    got = by_key(loading.load_class_report(t["trips"], t["cargo"], t["wagons"]), "trip_id", "utilization_pct", "load_status")
    assert got == {
        1: (100.0, "optimal"),
        2: (70.0, "optimal"),
        3: (101.67, "Overloaded"),
        4: (68.33, "underutilization"),
    }


def test_copies_never_multiply_loads(t):
    got = by_key(loading.trip_load(t["cargo"]), "trip_id", "total_load_tons")
    assert got[2] == (Decimal("42.00"),)


def test_overload_test_and_inverted_variant(t):
    default = by_key(loading.wagon_overloads(t["trips"], t["cargo"], t["wagons"]), "wagon_id", "total_trip", "overloaded_trips")
    written = by_key(
        loading.wagon_overloads(t["trips"], t["cargo"], t["wagons"], as_written=True), "wagon_id", "total_trip", "overloaded_trips"
    )
    assert default == {"w1": (3, 1), "w2": (1, 0)}
    assert written == {"w1": (3, 1), "w2": (1, 1)}


def test_rounded_and_exact_classes_differ_just_above_100(spark):
    wagons = frame(spark, "wagons", [("w", "BOXN", 250, None, "Active", 1), ("z", "BOXN", 0, None, "Active", 1),
                                     ("n", "BOXN", None, None, "Active", 1)])
    trips = frame(spark, "trips", [(1, "w", "r", None, None, 1, 1, "On Time", None),
                                   (2, "z", "r", None, None, 1, 1, "On Time", None),
                                   (3, "n", "r", None, None, 1, 1, "On Time", None)])
    # 250.01 tons on a 250-ton wagon is 100.004%.
    cargo = frame(spark, "cargo", [(1, 1, "Coal", Decimal("250.01")), (2, 2, "Coal", Decimal("5.00")),
                                   (3, 3, "Coal", Decimal("5.00"))])
    rounded = by_key(loading.load_class_report(trips, cargo, wagons), "trip_id", "utilization_pct", "load_status")
    assert rounded == {1: (100.0, "optimal"), 2: (None, "optimal"), 3: (None, "optimal")}
    exact = by_key(loading.load_status_counts(trips, cargo, wagons), "load_status", "trip_count")
    assert exact == {"OVERLOAD": (1,), "OPTIMAL": (2,)}


def test_maintenance_risk_strict_bounds(t):
    got = by_key(maintenance.maintenance_risk(t["maintenance"]), "wagon_id", "total_downtime", "maintenance_risk")
    assert got == {"w4": (20, "high risk"), "w1": (10, "medium risk"), "w2": (3, "low risk")}


def test_value_exactly_on_mean_bounds(spark):
    # Totals 15, 5, 10: mean 10, so 15 is exactly 1.5 x mean (medium) and 7 would be below 0.7 x mean.
    m = frame(spark, "maintenance", [("a", "x", None, None, 15, None), ("b", "y", None, None, 5, None),
                                     ("c", "z", None, None, 10, None)])
    got = by_key(maintenance.maintenance_risk(m), "wagon_id", "maintenance_risk")
    assert got == {"x": ("medium risk",), "y": ("low risk",), "z": ("medium risk",)}
    # Trip counts 12, 8, 10: mean 10, so 12 is exactly 1.2 x mean (high) and 8 exactly 0.8 x mean (low).
    trips = frame(spark, "trips", [(i, w, None, None, None, None, None, None, None)
                                   for i, w in enumerate(["a"] * 12 + ["b"] * 8 + ["c"] * 10)])
    cls = by_key(utilization.utilization_class(trips), "wagon_id", "utilization_category")
    assert cls == {"a": ("high utilization",), "b": ("low utilization",), "c": ("medium utilization",)}


def test_bottleneck_bounds_use_rounded_values(spark):
    routes = frame(spark, "routes", [("r", "A", "B", 1, "Z")])
    # 2 of 5 trips delayed is 40.00% (mean delay 8 h): not above 40, so the route is out.
    trips = frame(spark, "trips", [(i, "w", "r", None, None, 0, 20 if i < 2 else 0, None, None) for i in range(5)])
    assert delays.bottleneck_routes(trips, routes).count() == 0
    # 3 of 5 is 60% with a 12 h mean: in.
    trips = frame(spark, "trips", [(i, "w", "r", None, None, 0, 20 if i < 3 else 0, None, None) for i in range(5)])
    assert by_key(delays.bottleneck_routes(trips, routes), "route_id", "delay_pct", "avg_delay") == {"r": (60.0, 12.0)}


def test_rounding_is_half_away_from_zero_from_the_exact_value(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0), (None, 1)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio("a", "b")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]
    assert df.select(percent(F.lit(1), F.lit(8))).first()[0] == 12.5


def test_many_to_many_modes(t):
    args = (t["trips"], t["maintenance"])
    assert by_key(health.maintenance_delay_impact(*args), "wagon_id", "delayed_trips", "total_trips") == {
        "w1": (2, 3), "w2": (1, 2)
    }
    assert by_key(health.maintenance_delay_impact(*args, as_written=True), "wagon_id", "delayed_trips", "total_trips") == {
        "w1": (4, 6), "w2": (1, 2)
    }


def test_scorecard_has_every_wagon(t):
    got = by_key(
        health.wagon_scorecard(t["wagons"], t["trips"], t["maintenance"]),
        "wagon_id", "total_trips", "avg_delay_hr", "avg_idle_hr", "maintenance_event", "downtime_days",
    )
    assert got == {
        "w1": (3, 4.33, 0.0, 2, 10),
        "w2": (2, 0.5, -6.0, 1, 3),
        "w3": (0, 0.0, 0.0, 0, 0),
        "w4": (0, 0.0, 0.0, 1, 20),
    }


def test_downtime_bands(t):
    args = (t["trips"], t["maintenance"])
    assert by_key(health.downtime_vs_delay(*args), "downtime_category", "avg_delay") == {
        "medium downtime": (4.33,), "low downtime": (0.5,)
    }
    assert by_key(health.downtime_vs_delay(*args, as_written=True), "downtime_category", "avg_delay") == {
        "high downtime": (4.33,), "low downtime": (0.5,)
    }


def test_watchlist_modes(t):
    args = (t["wagons"], t["trips"], t["maintenance"])
    assert health.wagon_watchlist(*args).count() == 0
    got = by_key(health.wagon_watchlist(*args, as_written=True), "wagon_id", "total_trips", "delayed_trips", "downtime_days", "avg_delay")
    assert got == {"w1": (6, 4, 30, 4.33)}


def test_missing_keys_and_orphans(t):
    assert sorted(r.trip_id for r in quality.trips_missing_keys(t["trips"]).collect()) == [5, 6]
    got = by_key(
        quality.orphan_references(t["trips"], t["wagons"], t["routes"], t["cargo"], t["maintenance"]),
        "reference", "null_rows", "orphan_rows", "orphan_values",
    )
    assert got["trips.wagon_id"] == (1, 0, 0)
    assert got["cargo.trip_id"] == (0, 0, 0)


def test_duplicate_flags(t):
    flagged = flag_duplicates(t["cargo"])
    assert flagged.count() == 9
    assert flagged.filter("is_duplicate").count() == 1
    assert flagged.filter("NOT is_duplicate").count() == t["cargo"].distinct().count()


def test_validation_reasons_in_order(t):
    v = quality.trip_validation(t["trips"], t["wagons"], t["routes"]).collect()
    reasons = sorted((r.trip_id, tuple(r.reasons)) for r in v)
    assert (5, ("null_route",)) in reasons
    assert (6, ("null_wagon",)) in reasons
    assert reasons.count((2, ())) == 1 and reasons.count((2, ("duplicate",))) == 1


def test_health_labels_each_way(spark):
    def verdict(delayed, trips, high_wagons, wagons):
        t = frame(spark, "trips", [(i, "w", "r", None, None, 0, 1 if i < delayed else 0, None, None) for i in range(trips)])
        risk = spark.createDataFrame(
            [(f"w{i}", 1, "high risk" if i < high_wagons else "low risk") for i in range(wagons)],
            "wagon_id string, total_downtime long, maintenance_risk string",
        )
        return health.operational_health_from(t, risk).first().operational_health

    assert verdict(41, 100, 0, 10) == "High Risk"
    assert verdict(0, 100, 16, 100) == "High Risk"
    assert verdict(21, 100, 0, 10) == "Medium Risk"
    assert verdict(0, 100, 6, 100) == "Medium Risk"
    assert verdict(20, 100, 5, 100) == "Healthy"


def test_empty_inputs_are_healthy(spark):
    t = frame(spark, "trips", [])
    m = frame(spark, "maintenance", [])
    row = health.operational_health(t, m).first()
    assert (row.delay_pct, row.high_risk_pct, row.operational_health) == (None, None, "Healthy")


def test_days_since_maintenance_same_day_counts(spark, t):
    m = frame(spark, "maintenance", [("a", "w1", t["trips"].first().departure_time.date(), "Preventive", 1, None)])
    got = by_key(health.trip_days_since_maintenance(t["trips"], m), "trip_id", "days_since_maintenance")
    assert got[1] == (0,)
    assert got[6] == (None,)


def test_ranked_reports_keep_the_report_order(t):
    assert [r.wagon_id for r in utilization.trips_per_wagon(t["trips"]).collect()] == ["w1", "w2", None]
    assert [r.wagon_id for r in utilization.trips_per_wagon(t["trips"], ascending=True).collect()] == [None, "w2", "w1"]
    assert [r.wagon_id for r in utilization.active_wagon_usage(t["wagons"], t["trips"]).collect()] == ["w3", "w2", "w1"]
    assert [r.route_id for r in delays.route_delays(t["trips"], t["routes"]).collect()] == ["r1", "r2"]
    assert [r.wagon_id for r in maintenance.maintenance_risk(t["maintenance"]).collect()] == ["w4", "w1", "w2"]


def test_preventive_priority_and_downtime_pareto(spark):
    from tests.fixture import d

    # Made-up events: x was never serviced preventively, z's event is re-sent as a copy,
    # and the NULL-wagon event sets the newest date of the log (2024-04-15).
    m = frame(spark, "maintenance", [
        ("a", "x", d("2024-01-01"), " corrective ", 30, None),
        ("b", "y", d("2024-01-10"), "Preventive", 25, None),
        ("c", "y", d("2024-03-01"), "corrective", 5, None),
        ("e", "z", d("2024-02-01"), "Preventive", 30, None),
        ("e", "z", d("2024-02-01"), "Preventive", 30, None),
        ("f", "q", d("2024-04-01"), "Preventive", 1, None),
        ("g", "r", d("2024-04-01"), "Preventive", 2, None),
        ("h", "s", d("2024-04-01"), "Preventive", 2, None),
        ("i", None, d("2024-04-15"), "Preventive", 1, None),
    ])
    # Totals 30, 30, 30, 1, 2, 2 and 1 (NULL group): mean 97/7, so only x, y and z exceed 1.5 x mean.
    got = rows(maintenance.preventive_maintenance_priority(m), "priority", "wagon_id", "preventive_events",
               "corrective_events", "days_since_preventive")
    assert got == [(1, "x", 0, 1, None), (2, "y", 1, 1, 96), (3, "z", 1, 0, 74)]
    pareto = rows(maintenance.downtime_pareto_wagons(m), "position", "wagon_id", "share_pct", "cumulative_pct")
    assert pareto == [(1, "x", 31.58, 31.58), (2, "y", 31.58, 63.16), (3, "z", 31.58, 94.74),
                      (4, "r", 2.11, 96.84), (5, "s", 2.11, 98.95), (6, "q", 1.05, 100.0)]
