"""Plan checks: no Python in batch reports, pruned scans, one trip scan per combined report."""

from __future__ import annotations

import inspect
import re

import pytest

from railyard.operators import health
from railyard.plans import analyses
from railyard.sources.tables import load_fleet

_PYTHON_NODES = ("PythonUDF", "EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")
_MODEL_JOBS = {"trip_delay_model", "maintenance_need_model"}
_BATCH = [
    name
    for name, fn in inspect.getmembers(analyses, inspect.isfunction)
    if fn.__module__ == analyses.__name__ and not name.startswith("_") and name not in _MODEL_JOBS
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", _BATCH)
def test_batch_reports_stay_on_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(analyses, name)(spark, sf0001))
    assert not any(node in plan for node in _PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = analyses.zone_delays(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "trips.parquet" in line]
    assert scans, plan
    for line in scans:
        columns = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        names = {c.split("#")[0] for c in columns.split(",")}
        assert names == {"trip_id", "route_id", "planned_duration_hrs", "actual_duration_hrs", "recorded_at"}, names


def test_combined_reports_scan_the_trip_log_once(spark, sf0001):
    t = load_fleet(spark, sf0001)
    for df in (
        health.wagon_scorecard(t.wagons, t.trips, t.maintenance),
        health.high_risk_wagons(t.wagons, t.trips, t.maintenance),
    ):
        df.collect()
        final = _plan(df).split("Initial Plan")[0]
        assert final.count("trips.parquet") == 1, final


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    t = load_fleet(spark, sf0001)
    a = health.wagon_scorecard(t.wagons, t.trips, t.maintenance)
    b = health.wagon_scorecard(t.wagons.repartition(3), t.trips.repartition(7, "wagon_id"), t.maintenance.repartition(5))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
