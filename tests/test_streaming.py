"""Streaming reports equal their batch versions for any file split, across a stop and restart."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from railyard.operators import delays, maintenance, utilization
from railyard.operators.curation import latest_trips
from railyard.plans import streams
from railyard.sources.tables import read_table


def _land(src_dir: str, dest: str, name: str, parts: int, sort_by: str | None, upto: int | None = None) -> None:
    """Copy ``name`` into ``dest`` as ``parts`` files (optionally sorted), writing only the first ``upto``."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if sort_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(sort_by, "ascending")]))
    if parts == 1:
        pq.write_table(table, os.path.join(dest, f"{name}.parquet"))
        return
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"{name}-{i:03d}.parquet"))


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def landing(tmp_path, sf0001):
    folder = tmp_path / "landing"
    folder.mkdir()
    _land(sf0001, str(folder), "routes", 1, None)
    return str(folder)


@pytest.mark.parametrize(
    "job,batch",
    [
        (streams.zone_delays_stream, lambda t, r: delays.zone_delays(t, r)),
        (streams.route_delays_stream, lambda t, r: delays.route_delays(t, r)),
        (streams.trips_per_wagon_stream, lambda t, r: utilization.trips_per_wagon(t)),
        (streams.trip_latest_state_stream, lambda t, r: latest_trips(t)),
        (streams.route_delay_trend_stream, lambda t, r: delays.route_weekly_delay_trend(t, r)),
    ],
)
def test_stream_resumes_and_matches_batch(spark, sf0001, landing, tmp_path, job, batch):
    out = str(tmp_path / "out")
    _land(sf0001, landing, "trips", 6, "recorded_at", upto=3)
    job(spark, landing, output_dir=out, files_per_batch=1)
    _land(sf0001, landing, "trips", 6, "recorded_at")
    result = job(spark, landing, output_dir=out, files_per_batch=2)
    expected = batch(read_table(spark, sf0001, "trips"), read_table(spark, sf0001, "routes"))
    assert _same(result, expected)


def test_daily_windows_match_batch(spark, sf0001, landing, tmp_path):
    from pyspark.sql import functions as F

    from railyard.functions import delay_hours, percent

    _land(sf0001, landing, "trips", 4, None)
    result = streams.daily_delay_windows_stream(spark, landing, output_dir=str(tmp_path / "o"), files_per_batch=1)
    t = latest_trips(read_table(spark, sf0001, "trips"))
    expected = (
        t.groupBy(F.window("departure_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("total_trips"), F.count_if(delay_hours() > 0).alias("delayed_trips"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total_trips",
                "delayed_trips", percent("delayed_trips", "total_trips").alias("delay_pct"))
    )
    assert _same(result, expected)


def test_maintenance_risk_stream(spark, sf0001, tmp_path):
    folder = tmp_path / "m"
    folder.mkdir()
    _land(sf0001, str(folder), "maintenance", 3, None)
    result = streams.maintenance_risk_stream(spark, str(folder), output_dir=str(tmp_path / "o"), files_per_batch=1)
    expected = maintenance.maintenance_risk(read_table(spark, sf0001, "maintenance"))
    assert _same(result, expected)


def test_overdue_alerts_are_raised_once_for_any_split(spark, sf0001, landing, tmp_path):
    out = str(tmp_path / "out")
    _land(sf0001, landing, "trips", 7, "recorded_at", upto=4)
    early = {r.trip_id for r in streams.overdue_trips_stream(spark, landing, output_dir=out, files_per_batch=1).collect()}
    _land(sf0001, landing, "trips", 7, "recorded_at")
    resumed = streams.overdue_trips_stream(spark, landing, output_dir=out, files_per_batch=2)
    at_once = streams.overdue_trips_stream(spark, sf0001, output_dir=str(tmp_path / "once"))
    assert early and early < {r.trip_id for r in resumed.collect()} and _same(resumed, at_once)
    raised = spark.read.parquet(f"{out}/judged").filter("is_overdue")
    assert raised.count() == raised.select("trip_id").distinct().count()


def test_dispatch_load_check_resumes(spark, sf0001, landing, tmp_path):
    for name in ("cargo", "wagons"):
        _land(sf0001, landing, name, 1, None)
    out = str(tmp_path / "out")
    _land(sf0001, landing, "trips", 6, "recorded_at", upto=3)
    streams.dispatch_load_check_stream(spark, landing, output_dir=out, files_per_batch=1)
    _land(sf0001, landing, "trips", 6, "recorded_at")
    resumed = streams.dispatch_load_check_stream(spark, landing, output_dir=out, files_per_batch=2)
    at_once = streams.dispatch_load_check_stream(spark, sf0001, output_dir=str(tmp_path / "once"))
    assert at_once.count() > 0 and _same(resumed, at_once)
