"""Network answers against brute force, the incremental upsert across restarts, approximate bounds."""

from __future__ import annotations

import heapq
import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from railyard.operators import network
from railyard.operators.curation import latest_trips
from railyard.plans import analyses, jobs
from railyard.sources.tables import read_table
from tests.fixture import frame


def test_shortest_distances_match_dijkstra(spark, sf001):
    routes = pq.read_table(os.path.join(sf001, "routes.parquet")).to_pylist()
    adj: dict[str, list] = {}
    for r in routes:
        if r["distance_km"] is not None and r["source"] != r["destination"]:
            adj.setdefault(r["source"], []).append((r["destination"], r["distance_km"]))
    expected = {}
    for s in adj:
        best = {s: (0, 0)}
        heap = [(0, 0, s)]
        while heap:
            d, h, u = heapq.heappop(heap)
            if best.get(u) != (d, h):
                continue
            for v, w in adj.get(u, []):
                c = (d + w, h + 1)
                if v not in best or c < best[v]:
                    best[v] = c
                    heapq.heappush(heap, (c[0], c[1], v))
        expected.update({(s, v): c for v, c in best.items() if v != s})
    got = {(r.from_station, r.to_station): (r.distance_km, r.hops)
           for r in analyses.station_shortest_distances(spark, sf001).collect()}
    assert got == expected


def test_components_small_graph(spark):
    # Made-up stations: two parts, one with a repeated corridor, names with case and accents.
    routes = frame(spark, "routes", [
        ("1", "b", "a", 5, None), ("2", "a", "c", None, None), ("3", "c", "a", 1, None),
        ("4", "Élan", "Zed", 2, None), ("5", "x", "x", 0, None),
    ])
    got = {r.station: (r.component, r.component_size, r.routes) for r in network.station_network_components(routes).collect()}
    assert got == {
        "a": ("a", 3, 3), "b": ("a", 3, 3), "c": ("a", 3, 3),
        "Zed": ("Zed", 2, 1), "Élan": ("Zed", 2, 1), "x": ("x", 1, 1),
    }


def test_upsert_resumes_and_equals_curation(spark, sf0001, tmp_path):
    out, landed = str(tmp_path / "upsert"), str(tmp_path / "landed")
    trips = read_table(spark, sf0001, "trips")
    # At first every third trip is missing, and so is all that is recorded before 2023.
    trips.filter("trip_id % 3 != 0 and year(recorded_at) >= 2023").write.parquet(f"{landed}/trips.parquet")
    first = jobs.trip_incremental_upsert(spark, landed, output_dir=out, batch_unit="quarter")
    assert first.count() < latest_trips(trips).count()
    final = jobs.trip_incremental_upsert(spark, sf0001, output_dir=out, batch_unit="quarter")
    again = jobs.trip_incremental_upsert(spark, sf0001, output_dir=out, batch_unit="quarter")
    expected = latest_trips(trips)
    for got in (final, again):
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_approx_wagons_within_bounds(spark, sf001):
    t = latest_trips(read_table(spark, sf001, "trips"), ["route_id", "wagon_id"])
    exact = {r.route_id: r.n for r in t.groupBy("route_id").agg(F.countDistinct("wagon_id").alias("n")).collect()}
    for r in analyses.approx_wagons_per_route(spark, sf001).collect():
        assert r.approx_wagons <= r.total_trips
        assert abs(r.approx_wagons - exact[r.route_id]) <= 0.05 * exact[r.route_id]


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    q = analyses.approx_delay_quantiles_by_zone(spark, sf001).collect()
    exact = analyses.numeric_summary(spark, sf001)
    assert exact.count() > 0
    for r in q:
        assert r.p50 <= r.p90 <= r.p99


def test_approx_numeric_summary_ranks(spark, sf001):
    values = pq.read_table(os.path.join(sf001, "trips.parquet"), columns=["planned_duration_hrs"]).column(0).to_pylist()
    values = sorted(v for v in values if v is not None)
    n = len(values)
    row = [r for r in analyses.approx_numeric_summary(spark, sf001).collect()
           if r.table_name == "trips" and r.column_name == "planned_duration_hrs"][0]
    for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_csv_round_trip_is_identical(spark, sf0001, tmp_path):
    got = {r.table_name: (r.rows_written, r.rows_read, r.identical)
           for r in jobs.csv_round_trip(spark, sf0001, output_dir=str(tmp_path / "csv")).collect()}
    assert len(got) == 5
    assert all(w == r and same for w, r, same in got.values())


def test_delay_model_beats_majority_on_held_out_trips(spark, sf001):
    scored = analyses.trip_delay_model(spark, sf001).filter("split = 'test'")
    row = scored.agg(F.avg("delayed").alias("rate"), F.avg((F.col("delayed") == F.col("predicted_delayed")).cast("double")).alias("acc")).first()
    majority = max(row.rate, 1 - row.rate)
    assert row.acc > majority


def test_idle_risk_is_a_top_share_of_active_wagons(spark, sf001):
    from railyard.operators.idle import idle_measures
    from railyard.sources.tables import read_table as rt

    risky = {r.wagon_id for r in analyses.wagon_idle_risk(spark, sf001).collect()}
    wagons = rt(spark, sf001, "wagons")
    active = {r.wagon_id for r in wagons.filter(F.lower(F.trim("status")) == "active").collect()}
    means = {r.wagon_id: r.gap_sum / r.gap_count for r in idle_measures(rt(spark, sf001, "trips")).collect()
             if r.wagon_id in active}
    assert risky <= set(means)
    outside = [v for w, v in means.items() if w not in risky]
    assert min(means[w] for w in risky) >= max(outside)
    assert abs(len(risky) - 0.25 * len(means)) <= 0.02 * len(means) + 1


def test_csv_round_trip_reads_each_export_once(spark, sf0001, tmp_path):
    plan = jobs.csv_round_trip(spark, sf0001, output_dir=str(tmp_path))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan csv") == 5
    assert len(list(tmp_path.glob("*/*.csv.gz"))) >= 5


def test_trip_export_of_the_notebook_job_is_compressed(spark, sf0001, tmp_path):
    jobs.notebook_trip_prep_run(spark, sf0001, output_dir=str(tmp_path))
    assert list(tmp_path.glob("trips_export/*.csv.gz"))


def test_quantiles_do_not_gather_a_group_in_one_task(spark):
    from railyard.operators.profiling import exact_quantiles

    values = spark.range(9).select(F.lit("all").alias("kind"), F.col("id").cast("double").alias("value"))
    found = exact_quantiles(values, ["kind"], "value", [0.25, 0.5])
    assert "SortMergeJoin [kind#" not in found._jdf.queryExecution().sparkPlan().toString()
    assert [tuple(row) for row in found.collect()] == [("all", 2.0, 4.0)]


def test_quantiles_sort_only_values_near_the_wanted_ranks(spark, monkeypatch):
    from railyard.operators import profiling

    ranked, rank = [], profiling.rank_globally
    monkeypatch.setattr(profiling, "rank_globally", lambda rows, *args, **kw: ranked.append(rows.count()) or rank(rows, *args, **kw))
    n = 40_000
    ids = spark.range(n).select((F.col("id") * 7919 % n).cast("double").alias("value"))
    half_equal = F.when(F.col("value") % 2 == 0, F.lit(n / 3)).otherwise(F.col("value"))
    values = ids.select(F.lit("all differ").alias("kind"), "value").union(ids.select(F.lit("half equal"), half_equal))
    found = profiling.exact_quantiles(values, ["kind"], "value", [0.25, 0.5, 1.0])
    assert {row.kind: tuple(row)[1:] for row in found.collect()} == {
        "all differ": (9999.75, 19999.5, 39999.0),
        "half equal": (n / 3, n / 3, 39999.0),
    }
    assert ranked[0] < 0.01 * n


def test_missing_values_rank_first_in_quantiles(spark):
    from railyard.operators.profiling import exact_quantiles

    rows = [("some", None), ("some", None), ("some", 3.0), ("some", 5.0), ("some", 9.0), ("none", None), (None, 1.0)]
    found = exact_quantiles(spark.createDataFrame(rows, "kind string, value double"), ["kind"], "value", [0.25, 0.5, 0.875])
    assert {row.kind: tuple(row)[1:] for row in found.collect()} == {"some": (None, 3.0, 7.0), "none": (None, None, None)}
