"""Forecasts beat their simple baselines on the 90 days before, and never look ahead."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from railyard.operators import forecasts
from railyard.sources.tables import load_fleet


@pytest.fixture(scope="module")
def largest(spark, data_root):
    return load_fleet(spark, os.path.join(data_root, "sf0.1"))


def _maintenance_forecast(t, maintenance=None, trips=None):
    return forecasts.wagon_maintenance_forecast(t.wagons, trips or t.trips, t.cargo, maintenance or t.maintenance).collect()


def test_maintenance_backtest_beats_the_fleets_share(spark, largest):
    rows = _maintenance_forecast(largest)
    today = max(r.as_of for r in rows)
    before = today - dt.timedelta(days=90)
    assert {r.as_of for r in rows} == {today, before} and len(rows) == 2 * largest.wagons.count()
    assert all(0 <= r.need_probability <= 1 and (r.needed is None) == (r.as_of == today) for r in rows)

    events = largest.maintenance.filter(F.trim(F.lower("maintenance_type")) == "corrective").select("wagon_id", "maintenance_date").distinct().collect()
    within = lambda start: {e.wagon_id for e in events if start < e.maintenance_date <= start + dt.timedelta(days=90)}
    wagons = {r.wagon_id for r in rows}
    tested = [r for r in rows if r.as_of == before]
    assert {r.wagon_id for r in tested if r.needed} == within(before) & wagons
    share = len(within(before - dt.timedelta(days=90)) & wagons) / len(wagons)
    error = lambda guess: sum((guess(r) - r.needed) ** 2 for r in tested) / len(tested)
    assert sum(r.needed for r in tested) >= 100
    assert error(lambda r: r.need_probability) < error(lambda r: share)


def test_later_records_leave_the_backtests_unchanged(spark, sf001):
    t = load_fleet(spark, sf001)
    today = t.maintenance.agg(F.max("maintenance_date")).first()[0]
    cut = F.lit(today - dt.timedelta(days=90))
    # The last day stays in the log with one event of no wagon, so that today is the same.
    events = t.maintenance.filter(F.col("maintenance_date") <= cut).union(
        t.maintenance.filter(F.col("maintenance_date") == F.lit(today)).limit(1).withColumn("wagon_id", F.lit(None).cast("string"))
    )
    trips = t.trips.filter(F.to_date("recorded_at") <= cut)
    then = {r.wagon_id: r.need_probability for r in _maintenance_forecast(t) if r.as_of < today}
    cut_off = {r.wagon_id: r.need_probability for r in _maintenance_forecast(t, events, trips) if r.as_of < today}
    assert then.keys() == cut_off.keys() and all(cut_off[w] == pytest.approx(p, abs=1e-9) for w, p in then.items())

    today = t.trips.agg(F.to_date(F.max("departure_time"))).first()[0]
    cut = F.lit(today - dt.timedelta(days=90))
    last = t.trips.filter(F.to_date("departure_time") == F.lit(today)).limit(1).withColumn("route_id", F.lit(None).cast("string"))
    shorter = t.trips.filter(F.to_date("recorded_at") <= cut).union(last)
    then, cut_off = ({r.route_id: r.expected_delay_pct for r in forecasts.route_delay_forecast(trips, t.routes).collect() if r.as_of < today}
                     for trips in (t.trips, shorter))
    assert then.keys() == cut_off.keys() and all(cut_off[r] == pytest.approx(p) for r, p in then.items())


def test_route_backtest_beats_the_fleets_rate(spark, largest):
    rows = forecasts.route_delay_forecast(largest.trips, largest.routes).collect()
    today = max(r.as_of for r in rows)
    before = today - dt.timedelta(days=90)
    tested = [r for r in rows if r.as_of == before]
    assert len(rows) == 2 * len(tested) == 2 * largest.routes.count()
    assert all(0 <= r.expected_delay_pct <= 100 for r in rows) and all(r.trips is None for r in rows if r.as_of == today)
    known = forecasts._delay_counts(largest.trips.filter(F.to_date("recorded_at") <= F.lit(before))).agg(F.sum("d"), F.sum("n")).first()
    error = lambda guess: sum(r.trips * (guess(r) - r.actual_delay_pct) ** 2 for r in tested if r.trips)
    assert sum(r.trips for r in tested) >= 300
    assert error(lambda r: r.expected_delay_pct) < error(lambda r: 100 * known[0] / known[1])


def test_routes_with_little_history_stay_near_the_fleet(spark):
    counts = spark.createDataFrame([("a", 1000, 900), ("b", 1000, 100), ("c", 1, 1), (None, 10, 5)], "route_id string, n bigint, d bigint")
    rates, fleet = forecasts.pulled_rates(counts)
    rates = dict(map(tuple, rates.collect()))
    assert fleet == pytest.approx(1007 / 2013)
    assert rates["a"] == pytest.approx(0.9, abs=0.01) and rates["b"] == pytest.approx(0.1, abs=0.01) and fleet < rates["c"] < 0.95
    alike = spark.createDataFrame([("a", 100, 50), ("b", 100, 51)], "route_id string, n bigint, d bigint")
    rates, fleet = forecasts.pulled_rates(alike)
    assert {r.rate for r in rates.collect()} == {fleet}


def test_empty_tables(spark, largest):
    none = [getattr(largest, name).limit(0) for name in ("wagons", "trips", "cargo", "maintenance")]
    assert forecasts.wagon_maintenance_forecast(*none).collect() == []
    assert forecasts.route_delay_forecast(none[1], largest.routes).collect() == []
    alone = forecasts.wagon_maintenance_forecast(largest.wagons.limit(3), none[1], none[2], largest.maintenance.limit(1))
    assert len(alone.collect()) == 6
