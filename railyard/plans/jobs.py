"""Fleet jobs that write tables as well as returning a result.

Each job writes below a fresh run folder (``sources.store.run_dir``) on the
session's shared storage and returns what it stored, read back from the
written files, so the returned DataFrame no longer depends on recomputing the
job's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators import cleaning, curation, dashboard, delay_drivers as drivers, health, maintenance, prepare, quality, timelines
from railyard.sources.csv import read_csv, write_csv
from railyard.sources.schemas import SCHEMAS, TABLE_NAMES
from railyard.sources.store import materialize, run_dir
from railyard.sources.tables import load_fleet, read_table
from railyard.sources.trip_table import TripTable


def trip_curation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the latest record of every trip as the curated trip table and return it."""
    out = output_dir or run_dir(spark, "trip_curation")
    trips = read_table(spark, data_dir, "trips")
    return materialize(curation.latest_trips(trips), f"{out}/trips")


def maintenance_risk(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Classify maintained wagons by downtime risk and store the risk table."""
    out = output_dir or run_dir(spark, "maintenance_risk")
    risk = maintenance.maintenance_risk(read_table(spark, data_dir, "maintenance"))
    return materialize(risk, f"{out}/risk")


def executive_health_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Classify risk, store the risk table, read it back and give the one-row health verdict."""
    out = output_dir or run_dir(spark, "executive_health_run")
    risk = maintenance.maintenance_risk(read_table(spark, data_dir, "maintenance"))
    stored = materialize(risk, f"{out}/risk")
    verdict = health.operational_health_from(read_table(spark, data_dir, "trips"), stored)
    return materialize(verdict, f"{out}/health")


def executive_kpis(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute the dashboard's one-row KPI table and store it."""
    out = output_dir or run_dir(spark, "executive_kpis")
    t = load_fleet(spark, data_dir)
    return materialize(health.executive_kpis(t.wagons, t.trips, t.cargo, t.maintenance), f"{out}/kpis")


def wagon_scorecard(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the per-wagon scorecard and store it as a table."""
    out = output_dir or run_dir(spark, "wagon_scorecard")
    t = load_fleet(spark, data_dir)
    return materialize(health.wagon_scorecard(t.wagons, t.trips, t.maintenance), f"{out}/scorecard")


def enrich_trips(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Enrich every trip record, store the table and export it as CSV with a header."""
    out = output_dir or run_dir(spark, "enrich_trips")
    enriched = materialize(prepare.enrich_trips(read_table(spark, data_dir, "trips")), f"{out}/trips_enriched")
    write_csv(enriched, f"{out}/trips_enriched_csv")
    return enriched


def csv_round_trip(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Export each fleet table as gzipped CSV, load it back with its schema and compare the rows."""
    out = output_dir or run_dir(spark, "csv_round_trip")
    parts = []
    for name in TABLE_NAMES:
        original = read_table(spark, data_dir, name)
        write_csv(original, f"{out}/{name}", compression="gzip")
        back = read_csv(spark, f"{out}/{name}", SCHEMAS[name])
        both = original.withColumn("_read", F.lit(0)).unionByName(back.withColumn("_read", F.lit(1)))
        # Equal multisets hold every distinct row equally often.
        copies = both.groupBy(*original.columns).agg(F.count_if(F.col("_read") == 0).alias("_written"), F.sum("_read").alias("_read"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("_written"), F.lit(0)).alias("rows_written"),
                F.coalesce(F.sum("_read"), F.lit(0)).alias("rows_read"),
                (F.count_if(F.col("_written") != F.col("_read")) == 0).alias("identical"),
            ).select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "identical")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def trip_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate every trip record, store valid rows and a quarantine of failed rows with reasons."""
    out = output_dir or run_dir(spark, "trip_validation")
    t = load_fleet(spark, data_dir)
    checked = materialize(quality.validate_trips(t.trips, t.wagons, t.routes), f"{out}/checked")
    checked.filter("valid").drop("valid", "reasons").write.parquet(f"{out}/valid")
    checked.filter("NOT valid").drop("valid").write.parquet(f"{out}/quarantine")
    return checked.select("trip_id", "recorded_at", "valid", "reasons")


def dashboard_mart_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and store the dashboard's trip table, one wide row per trip."""
    out = output_dir or run_dir(spark, "dashboard_mart_run")
    t = load_fleet(spark, data_dir)
    return materialize(dashboard.dashboard_trips(t.wagons, t.routes, t.trips, t.cargo, t.maintenance), f"{out}/trips")


def trip_record_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store every version of every trip, so that a report can be repeated as of any past moment."""
    out = output_dir or run_dir(spark, "trip_record_history")
    return materialize(timelines.trip_record_history(read_table(spark, data_dir, "trips")), f"{out}/history")


def delay_drivers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """What each route, wagon and load class adds to the delay of trips, all else equal."""
    tables = (read_table(spark, data_dir, name) for name in ("trips", "cargo", "wagons"))
    return drivers.delay_drivers(*tables, output_dir or run_dir(spark, "delay_drivers"))


def fleet_cleaning_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store all five tables cleaned, one row for each key, and the log of every repair, which is returned."""
    out = output_dir or run_dir(spark, "fleet_cleaning_run")
    raw = load_fleet(spark, data_dir).as_dict()
    once = {name: materialize(table.distinct(), f"{out}/once/{name}") for name, table in raw.items() if name != "trips"}
    once["trips"] = materialize(curation.latest_trips(raw["trips"]), f"{out}/once/trips")
    for name in TABLE_NAMES:
        cleaning.table_repairs(name, once).write.mode("append").parquet(f"{out}/repairs")
    log = spark.read.parquet(f"{out}/repairs")
    for name in TABLE_NAMES:
        cleaning.repair(name, once[name], log).write.parquet(f"{out}/{name}.parquet")
    return log


def trip_incremental_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batch_unit: str = "year"
) -> DataFrame:
    """Merge trip records, batch by batch in ``recorded_at`` order, into a table with one row for each trip.

    Batches are the calendar ``batch_unit`` periods of ``recorded_at``. Each
    rewrites only the ranges of trips that it touches, and leaves its record
    count and checksum with the table. A rerun with the same ``output_dir``
    merges the periods that are new or have changed since, wherever they lie,
    and an interrupted batch again.
    """
    table = TripTable(spark, output_dir or run_dir(spark, "trip_incremental_upsert"))
    trips = read_table(spark, data_dir, "trips")
    period = F.date_trunc(batch_unit, F.col("recorded_at")).cast("timestamp_ntz")
    checksum = F.sum(F.xxhash64(*trips.columns).cast("decimal(38,0)"))
    # One row per calendar period: a handful of values, not data.
    found = trips.groupBy(period.alias("start")).agg(F.count(F.lit(1)).alias("records"), checksum.alias("checksum"))
    found = found.withColumn("end", F.timestamp_add(batch_unit, F.lit(1), "start"))
    merged = table.merged_batches()
    for row in sorted(found.collect()):
        name = f"{row.start:%Y-%m-%d} {row.records} {row.checksum}"
        if name not in merged:
            first, end = (F.lit(str(bound)).cast("timestamp_ntz") for bound in (row.start, row.end))
            table.merge(trips.filter((F.col("recorded_at") >= first) & (F.col("recorded_at") < end)), name)
    return table.read()


def notebook_trip_prep_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The notebook job end to end, distributed.

    Loads the five inputs with declared schemas, stores a profile of each
    (shape, column types and counts, categorical value counts, duplicate
    counts), enriches the latest record of every trip, exports it as gzipped CSV,
    reloads the export with typed timestamps and adds the fractional idle
    hours before every trip.
    """
    from railyard.operators import idle, profiling
    from railyard.plans.analyses import PROFILED_COLUMNS

    out = output_dir or run_dir(spark, "notebook_trip_prep_run")
    tables = load_fleet(spark, data_dir).as_dict()
    profiling.table_shape(tables).write.parquet(f"{out}/profile/shape")
    profiling.column_profile(tables).write.parquet(f"{out}/profile/columns")
    profiling.value_counts([(t, c, tables[t]) for t, c in PROFILED_COLUMNS]).write.parquet(f"{out}/profile/values")
    profiling.data_quality_report(tables).write.parquet(f"{out}/profile/duplicates")

    enriched = prepare.enrich_trips(curation.latest_trips(tables["trips"]))
    write_csv(enriched, f"{out}/trips_export", compression="gzip")
    reloaded = read_csv(spark, f"{out}/trips_export", enriched.schema)
    return materialize(idle.trip_idle_gaps(reloaded, curated=True), f"{out}/trips_prepared")


def fleet_report_run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run every section of the fleet SQL report as one job, each into its own folder.

    The latest trip records and the de-duplicated cargo and maintenance rows
    are stored once at the start; every section then reads those, so the raw
    log is de-duplicated once per run instead of once per section. The loads of
    trips and the idle gaps of wagons, which several sections report on, are
    stored once as well. Returns one row per section with its folder and row count.
    """
    from railyard.operators import delays, idle, loading, utilization
    from railyard.operators import maintenance as maint
    from railyard.operators import profiling

    out = output_dir or run_dir(spark, "fleet_report_run")
    raw = load_fleet(spark, data_dir)
    trips = materialize(curation.latest_trips(raw.trips), f"{out}/inputs/trips")
    cargo = materialize(curation.distinct_cargo(raw.cargo, raw.cargo.columns), f"{out}/inputs/cargo")
    events = materialize(raw.maintenance.distinct(), f"{out}/inputs/maintenance")
    w, r = raw.wagons, raw.routes
    loads = materialize(loading.trip_load(cargo), f"{out}/inputs/loads")
    reported = ["route_id", "planned_duration_hrs", "actual_duration_hrs"]
    loaded = materialize(loading.loaded_trips(trips, loads, w, reported, curated=True), f"{out}/inputs/loaded_trips")
    gaps = materialize(idle.idle_measures(trips, curated=True), f"{out}/inputs/idle_gaps")
    sections = {
        "table_counts": lambda: profiling.table_counts(raw.as_dict()),
        "trips_missing_keys": lambda: quality.trips_missing_keys(raw.trips),
        "trips_per_wagon": lambda: utilization.trips_per_wagon(trips, curated=True),
        "wagon_idle_time": lambda: idle.wagon_idle_time(gaps, curated=True),
        "utilization_class": lambda: utilization.utilization_class(trips, curated=True),
        "active_wagon_usage": lambda: utilization.active_wagon_usage(w, trips, curated=True),
        "route_delays": lambda: delays.route_delays(trips, r, curated=True),
        "bottleneck_routes": lambda: delays.bottleneck_routes(trips, r, curated=True),
        "zone_delays": lambda: delays.zone_delays(trips, r, curated=True),
        "distance_vs_delay": lambda: delays.distance_vs_delay(trips, r, curated=True),
        "trip_load": lambda: loading.trip_load(loads),
        "load_utilization": lambda: loading.load_utilization(loaded, loads, w, curated=True),
        "load_class": lambda: loading.load_class_report(loaded, loads, w, curated=True),
        "load_status_counts": lambda: loading.load_status_counts(loaded, loads, w, curated=True),
        "wagon_overloads": lambda: loading.wagon_overloads(loaded, loads, w, curated=True),
        "route_underloads": lambda: loading.route_underloads(loaded, loads, w, r, curated=True),
        "maintenance_frequency": lambda: maint.maintenance_frequency(events),
        "wagon_downtime": lambda: maint.wagon_downtime(events),
        "maintenance_severity": lambda: maint.maintenance_severity(events),
        "maintenance_mix": lambda: maint.maintenance_mix(events),
        "maintenance_risk": lambda: maint.maintenance_risk(events),
        "maintenance_delay_impact": lambda: health.maintenance_delay_impact(trips, events, curated=True),
        "wagon_scorecard": lambda: health.wagon_scorecard(w, trips, events, curated=True, gaps=gaps),
        "downtime_vs_delay": lambda: health.downtime_vs_delay(trips, events, curated=True),
        "load_vs_delay": lambda: loading.load_vs_delay(loaded, loads, w, curated=True),
        "high_risk_wagons": lambda: health.high_risk_wagons(w, trips, events, curated=True),
        "idle_time_report": lambda: idle.idle_time_report(gaps, curated=True),
        "route_delay_report": lambda: delays.route_delay_report(trips, r, curated=True),
        "load_status_report": lambda: loading.load_status_report(loaded, loads, w, curated=True),
        "maintenance_report": lambda: maint.maintenance_report(events),
        "wagon_watchlist": lambda: health.wagon_watchlist(w, trips, events, curated=True),
        "operational_health": lambda: health.operational_health(trips, events, curated=True),
    }
    summaries = []
    for name, build in sections.items():
        path = f"{out}/sections/{name}"
        stored = materialize(build(), path)
        summaries.append(
            stored.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("section"), F.lit(path).alias("path"), "rows"
            )
        )
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result
