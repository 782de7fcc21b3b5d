"""Read-only fleet reports as ``(spark, data_dir) -> DataFrame`` jobs.

Each function binds the tables it needs from ``data_dir`` with their declared
schemas and hands them to the operator of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import (
    delay_history,
    delays,
    empty_moves,
    forecasts,
    health,
    idle,
    loading,
    maintenance,
    models,
    network,
    paths,
    planning,
    prepare,
    profiling,
    quality,
    timelines,
    utilization,
)
from railyard.sources.tables import load_fleet, read_table


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# Route and zone delays
def route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.route_delays(*_read(spark, data_dir, "trips", "routes"))


def bottleneck_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.bottleneck_routes(*_read(spark, data_dir, "trips", "routes"))


def zone_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.zone_delays(*_read(spark, data_dir, "trips", "routes"))


def distance_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.distance_vs_delay(*_read(spark, data_dir, "trips", "routes"))


def route_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.route_delay_report(*_read(spark, data_dir, "trips", "routes"))


def distance_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.distance_delay_correlation(*_read(spark, data_dir, "trips", "routes"))


def corridor_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.corridor_delays(*_read(spark, data_dir, "trips", "routes"))


def zone_monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.zone_monthly_delay_trend(*_read(spark, data_dir, "trips", "routes"))


def route_weekly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.route_weekly_delay_trend(*_read(spark, data_dir, "trips", "routes"))


def persistent_bottleneck_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.persistent_bottleneck_routes(*_read(spark, data_dir, "trips", "routes"))


def worst_trips_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.worst_trips_per_route(*_read(spark, data_dir, "trips", "routes"))


def approx_delay_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.approx_delay_quantiles_by_zone(*_read(spark, data_dir, "trips", "routes"))


def approx_wagons_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return delays.approx_wagons_per_route(*_read(spark, data_dir, "trips", "routes"))


# Utilization and idle time
def trips_per_wagon(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.trips_per_wagon(*_read(spark, data_dir, "trips"))


def wagon_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle.wagon_idle_time(*_read(spark, data_dir, "trips"))


def idle_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle.idle_time_report(*_read(spark, data_dir, "trips"))


def trip_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle.trip_idle_gaps(*_read(spark, data_dir, "trips"))


def utilization_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.utilization_class(*_read(spark, data_dir, "trips"))


def active_wagon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.active_wagon_usage(*_read(spark, data_dir, "wagons", "trips"))


def wagon_type_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.wagon_type_utilization(*_read(spark, data_dir, "wagons", "trips"))


def fleet_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.fleet_monthly_trend(*_read(spark, data_dir, "trips"))


def wagon_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.wagon_busy_hours(*_read(spark, data_dir, "wagons", "trips"))


def delay_pareto_wagons(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.delay_pareto_wagons(*_read(spark, data_dir, "trips"))


def idle_band_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.idle_band_trips(*_read(spark, data_dir, "trips"))


# Cargo loading
def trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.trip_load(*_read(spark, data_dir, "cargo"))


def load_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_utilization(*_read(spark, data_dir, "trips", "cargo", "wagons"))


def load_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_class_report(*_read(spark, data_dir, "trips", "cargo", "wagons"))


def load_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_status_counts(*_read(spark, data_dir, "trips", "cargo", "wagons"))


def load_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_status_report(*_read(spark, data_dir, "trips", "cargo", "wagons"))


def wagon_overloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.wagon_overloads(*_read(spark, data_dir, "trips", "cargo", "wagons"))


def wagon_overloads_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.wagon_overloads(*_read(spark, data_dir, "trips", "cargo", "wagons"), as_written=True)


def route_underloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.route_underloads(*_read(spark, data_dir, "trips", "cargo", "wagons", "routes"))


def load_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.load_vs_delay(*_read(spark, data_dir, "trips", "cargo", "wagons"))


def zone_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.zone_load_status(*_read(spark, data_dir, "trips", "cargo", "wagons", "routes"))


def cargo_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.cargo_type_summary(*_read(spark, data_dir, "cargo"))


# Maintenance
def maintenance_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.maintenance_frequency(*_read(spark, data_dir, "maintenance"))


def wagon_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.wagon_downtime(*_read(spark, data_dir, "maintenance"))


def maintenance_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.maintenance_severity(*_read(spark, data_dir, "maintenance"))


def maintenance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.maintenance_mix(*_read(spark, data_dir, "maintenance"))


def maintenance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.maintenance_report(*_read(spark, data_dir, "maintenance"))


def preventive_maintenance_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.preventive_maintenance_priority(*_read(spark, data_dir, "maintenance"))


def downtime_pareto_wagons(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.downtime_pareto_wagons(*_read(spark, data_dir, "maintenance"))


def wagon_age_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.wagon_age_downtime(*_read(spark, data_dir, "wagons", "maintenance"))


def maintenance_type_by_wagon_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.maintenance_type_by_wagon_type(*_read(spark, data_dir, "wagons", "maintenance"))


def monthly_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.monthly_downtime(*_read(spark, data_dir, "maintenance"))


# Combined views and health
def maintenance_delay_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.maintenance_delay_impact(*_read(spark, data_dir, "trips", "maintenance"))


def maintenance_delay_impact_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.maintenance_delay_impact(*_read(spark, data_dir, "trips", "maintenance"), as_written=True)


def downtime_vs_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.downtime_vs_delay(*_read(spark, data_dir, "trips", "maintenance"))


def downtime_vs_delay_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.downtime_vs_delay(*_read(spark, data_dir, "trips", "maintenance"), as_written=True)


def high_risk_wagons(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.high_risk_wagons(*_read(spark, data_dir, "wagons", "trips", "maintenance"))


def high_risk_wagons_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.high_risk_wagons(*_read(spark, data_dir, "wagons", "trips", "maintenance"), as_written=True)


def wagon_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.wagon_watchlist(*_read(spark, data_dir, "wagons", "trips", "maintenance"))


def wagon_watchlist_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.wagon_watchlist(*_read(spark, data_dir, "wagons", "trips", "maintenance"), as_written=True)


def operational_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.operational_health(*_read(spark, data_dir, "trips", "maintenance"))


def trip_days_since_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.trip_days_since_maintenance(*_read(spark, data_dir, "trips", "maintenance"))


# Preparation, profiling and data quality
def truncate_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.truncate_arrival(*_read(spark, data_dir, "trips"))


def trips_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.trips_missing_keys(*_read(spark, data_dir, "trips"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_references(*_read(spark, data_dir, "trips", "wagons", "routes", "cargo", "maintenance"))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_counts(load_fleet(spark, data_dir).as_dict())


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(load_fleet(spark, data_dir).as_dict())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(load_fleet(spark, data_dir).as_dict())


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(load_fleet(spark, data_dir).as_dict())


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_numeric_summary(load_fleet(spark, data_dir).as_dict())


# The nine categorical columns inspected when profiling the inputs.
PROFILED_COLUMNS = (
    ("wagons", "wagon_type"),
    ("wagons", "status"),
    ("cargo", "cargo_type"),
    ("maintenance", "maintenance_type"),
    ("maintenance", "wagon_id"),
    ("routes", "zone"),
    ("routes", "source"),
    ("routes", "destination"),
    ("trips", "trip_status"),
)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_fleet(spark, data_dir).as_dict()
    return profiling.value_counts([(table, col, t[table]) for table, col in PROFILED_COLUMNS])


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.flag_duplicates(*_read(spark, data_dir, "cargo"))


def trips_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview(*_read(spark, data_dir, "trips"), order_by=["trip_id", "recorded_at"], n=5)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.data_quality_report(load_fleet(spark, data_dir).as_dict())


# Station network
def station_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.station_network_components(*_read(spark, data_dir, "routes"))


def station_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.station_shortest_distances(*_read(spark, data_dir, "routes"))


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return utilization.late_record_audit(*_read(spark, data_dir, "trips"))


def route_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.route_closure_impact(*_read(spark, data_dir, "routes", "trips"))


def frequent_wagon_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.frequent_wagon_paths(*_read(spark, data_dir, "trips", "routes"))


# Delay through time
def carried_over_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_history.carried_over_delays(*_read(spark, data_dir, "trips"))


def route_delay_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_history.route_delay_periods(*_read(spark, data_dir, "trips", "routes"))


def delay_rate_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_history.delay_rate_change_causes(*_read(spark, data_dir, "trips", "routes"))


# Planning and models
def wagon_reallocation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning.wagon_reallocation_plan(*_read(spark, data_dir, "wagons", "trips", "routes"))


def empty_wagon_flow_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_moves.empty_wagon_flow_plan(*_read(spark, data_dir, "trips", "routes"))


def wagon_maintenance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.wagon_maintenance_forecast(*_read(spark, data_dir, "wagons", "trips", "cargo", "maintenance"))


def route_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.route_delay_forecast(*_read(spark, data_dir, "trips", "routes"))


def trip_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.trip_delay_model(*_read(spark, data_dir, "trips", "routes", "wagons", "cargo", "maintenance"))


def maintenance_need_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.maintenance_need_model(*_read(spark, data_dir, "wagons", "trips", "cargo", "maintenance"))


def overload_tonnage_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.overload_tonnage_by_route(*_read(spark, data_dir, "trips", "cargo", "wagons", "routes"))


def wagon_idle_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle.wagon_idle_risk(*_read(spark, data_dir, "wagons", "trips"))


def underload_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.underload_consolidation(*_read(spark, data_dir, "trips", "cargo", "wagons", "routes"))


def maintenance_effect_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.maintenance_effect_on_delays(*_read(spark, data_dir, "trips", "maintenance"))


def time_to_corrective_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.time_to_corrective_maintenance(*_read(spark, data_dir, "maintenance"))


# Wagons over time
def fleet_daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.fleet_daily_availability(*_read(spark, data_dir, "wagons", "trips", "maintenance"))


def wagon_timeline_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.wagon_timeline_conflicts(*_read(spark, data_dir, "trips", "maintenance"))
