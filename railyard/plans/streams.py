"""Streaming jobs run to completion over the trip or maintenance files in a folder.

Each job starts its streaming query with an ``availableNow`` trigger, which
processes every file present (in as many micro-batches as the source limits
allow), waits for it to finish, and returns the report read from the stored
deltas. Running the same job again with the same ``output_dir`` resumes from
its checkpoint and only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.sources.store import run_dir
from railyard.sources.tables import read_table
from railyard.streaming import reports
from railyard.streaming.sources import maintenance_stream, trip_stream


def _run(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def trip_latest_state_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out = output_dir or run_dir(spark, "trip_latest_state_stream")
    _run(reports.start_trip_latest_state(trip_stream(spark, data_dir, files_per_batch=files_per_batch),
                                         f"{out}/current", f"{out}/checkpoint"))
    return reports.read_trip_latest_state(spark, f"{out}/current")


def route_delays_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out = output_dir or run_dir(spark, "route_delays_stream")
    _run(reports.start_route_delays(trip_stream(spark, data_dir, files_per_batch=files_per_batch),
                                    f"{out}/deltas", f"{out}/checkpoint"))
    return reports.read_route_delays(spark, f"{out}/deltas", read_table(spark, data_dir, "routes"))


def zone_delays_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out = output_dir or run_dir(spark, "zone_delays_stream")
    _run(reports.start_route_delays(trip_stream(spark, data_dir, files_per_batch=files_per_batch),
                                    f"{out}/deltas", f"{out}/checkpoint"))
    return reports.read_zone_delays(spark, f"{out}/deltas", read_table(spark, data_dir, "routes"))


def trips_per_wagon_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out = output_dir or run_dir(spark, "trips_per_wagon_stream")
    _run(reports.start_trips_per_wagon(trip_stream(spark, data_dir, files_per_batch=files_per_batch),
                                       f"{out}/deltas", f"{out}/checkpoint"))
    return reports.read_trips_per_wagon(spark, f"{out}/deltas")


def daily_delay_windows_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out = output_dir or run_dir(spark, "daily_delay_windows_stream")
    _run(reports.start_daily_delay_windows(trip_stream(spark, data_dir, files_per_batch=files_per_batch),
                                           f"{out}/deltas", f"{out}/checkpoint"))
    return reports.read_daily_delay_windows(spark, f"{out}/deltas")


def maintenance_risk_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out = output_dir or run_dir(spark, "maintenance_risk_stream")
    _run(reports.start_maintenance_totals(maintenance_stream(spark, data_dir, files_per_batch=files_per_batch),
                                          f"{out}/totals", f"{out}/checkpoint"))
    return reports.read_maintenance_risk(spark, f"{out}/totals")


def route_delay_trend_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out = output_dir or run_dir(spark, "route_delay_trend_stream")
    _run(reports.start_route_delay_trend(trip_stream(spark, data_dir, files_per_batch=files_per_batch),
                                         f"{out}/deltas", f"{out}/checkpoint"))
    return reports.read_route_delay_trend(spark, f"{out}/deltas", read_table(spark, data_dir, "routes"))


def dispatch_load_check_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out = output_dir or run_dir(spark, "dispatch_load_check_stream")
    _run(reports.start_dispatch_load_check(trip_stream(spark, data_dir, files_per_batch=files_per_batch),
                                           f"{out}/open_trips", f"{out}/checkpoint"))
    return reports.read_dispatch_load_check(spark, f"{out}/open_trips", read_table(spark, data_dir, "cargo"),
                                            read_table(spark, data_dir, "wagons"))


def overdue_trips_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    out = output_dir or run_dir(spark, "overdue_trips_stream")
    _run(reports.start_overdue_trips(trip_stream(spark, data_dir, files_per_batch=files_per_batch), f"{out}/judged", f"{out}/checkpoint"))
    return reports.read_overdue_trips(spark, f"{out}/judged")
