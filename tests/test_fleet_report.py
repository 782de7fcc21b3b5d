"""The report job gives what each report gives alone, without curating the stored trips again."""

from __future__ import annotations

from railyard.operators import delays, health, idle, loading, utilization
from railyard.operators.curation import latest_trips
from railyard.plans import analyses, jobs
from railyard.sources.tables import load_fleet
from tests.compare import same_rows


def test_sections_equal_single_reports(spark, sf0001, tmp_path):
    for row in jobs.fleet_report_run(spark, sf0001, output_dir=str(tmp_path / "run")).collect():
        alone = getattr(analyses if hasattr(analyses, row.section) else jobs, row.section)(spark, sf0001)
        stored = [tuple(r) for r in spark.read.parquet(row.path).collect()]
        ok, why = same_rows(stored, [tuple(r) for r in alone.collect()])
        assert ok and len(stored) == row.rows, f"{row.section}: {why}"


def test_curated_trips_are_not_reduced_again(spark, sf0001):
    t = load_fleet(spark, sf0001)
    trips = t.trips

    def newest_records(df) -> bool:
        return "max(struct(recorded_at" in df._jdf.queryExecution().optimizedPlan().toString()

    assert newest_records(latest_trips(trips))
    for report in (
        delays.zone_delays(trips, t.routes, curated=True),
        utilization.utilization_class(trips, curated=True),
        idle.wagon_idle_time(trips, curated=True),
        loading.load_status_report(trips, t.cargo, t.wagons, curated=True),
        health.wagon_scorecard(t.wagons, trips, t.maintenance, curated=True),
        health.high_risk_wagons(t.wagons, trips, t.maintenance, curated=True),
        health.operational_health(trips, t.maintenance, curated=True),
    ):
        assert not newest_records(report)


def test_loads_and_idle_gaps_are_computed_once(spark, sf0001, monkeypatch):
    summed, searched = [], []
    distinct, previous = loading.distinct_cargo, idle.with_previous_arrival
    monkeypatch.setattr(loading, "distinct_cargo", lambda *a: summed.append(1) or distinct(*a))
    monkeypatch.setattr(idle, "with_previous_arrival", lambda *a: searched.append(1) or previous(*a))
    jobs.fleet_report_run(spark, sf0001)
    assert (len(summed), len(searched)) == (1, 1)


def test_partitions_of_cargo_grow_with_its_input(spark):
    rows = [(i, i // 2, "Coal", None) for i in range(40)]
    cargo = spark.createDataFrame(rows, "consignment_id bigint, trip_id bigint, cargo_type string, weight_tons decimal(12,2)")
    for splits in (2, 7):
        plan = loading.cargo_type_summary(cargo.repartition(splits))._jdf.queryExecution().optimizedPlan().toString()
        assert f"RepartitionByExpression [trip_id" in plan and f"], {32 * splits}" in plan
