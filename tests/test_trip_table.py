"""A merged trip table has one row for each trip, rewrites only what a batch touches, and survives a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from railyard.operators.curation import latest_trips
from railyard.sources.tables import read_table
from railyard.sources.trip_table import TripTable


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_batches_in_any_order_give_the_latest_records(spark, sf0001, scratch):
    trips = read_table(spark, sf0001, "trips")
    table = TripTable(spark, scratch, range_size=700)
    assert table.read().isEmpty() and table.merged_batches() == set()
    changes = []
    for part in (2, 0, 2, 1):
        batch = trips.filter(F.pmod(F.xxhash64("trip_id", "recorded_at"), F.lit(3)) == part)
        table.merge(batch, f"{part} {len(changes)}", lambda found: changes.append(found.agg(F.sum("sign"), F.count("*")).first()))
    assert _same(table.read(), latest_trips(trips))
    assert sum(total or 0 for total, _ in changes) == table.read().count()
    assert changes[2][1] == 0  # the same batch again
    assert len(table.merged_batches()) == 4


def test_only_touched_ranges_are_written(spark, sf0001, scratch):
    trips = read_table(spark, sf0001, "trips")
    table = TripTable(spark, scratch, range_size=500)
    table.merge(trips, "all")
    one = trips.agg(F.max("trip_id")).first()[0]
    before = set(os.listdir(f"{scratch}/rows"))
    table.merge(trips.filter(F.col("trip_id") == one).withColumn("recorded_at", F.lit("2030-01-01").cast("timestamp_ntz")), "one")
    (new,) = set(os.listdir(f"{scratch}/rows")) - before
    assert [name for name in os.listdir(f"{scratch}/rows/{new}") if name.startswith("id_range")] == [f"id_range={one // 500}"]
    assert table.read().count() == trips.select("trip_id").distinct().count()
    assert table.read().filter("year(recorded_at) = 2030").count() == 1


def test_a_stopped_batch_changes_nothing_and_can_be_repeated(spark, sf0001, scratch):
    trips, table, seen = read_table(spark, sf0001, "trips"), TripTable(spark, scratch), []
    half = trips.filter("trip_id % 2 = 0")
    table.merge(half, "half")

    def stop(changes):
        seen.append(changes.count())
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        table.merge(trips, "all", stop)
    assert _same(table.read(), latest_trips(half))
    table.merge(trips, "all", lambda changes: seen.append(changes.count()))
    table.merge(trips, "all", stop)  # merged already
    assert seen[0] == seen[1] and len(seen) == 2 and _same(table.read(), latest_trips(trips))


def test_a_batch_without_listener_is_not_held_in_memory(spark, sf0001, scratch, monkeypatch):
    trips, table = read_table(spark, sf0001, "trips"), TripTable(spark, scratch)
    monkeypatch.setattr(type(trips), "persist", lambda frame: pytest.fail("the batch is held"))
    table.merge(trips, "all")
    assert _same(table.read(), latest_trips(trips))


def _trips(spark, ids, recorded_at):
    record = "id trip_id, 'w1' wagon_id, 'r1' route_id, {0} departure_time, {0} arrival_time, 1 planned_duration_hrs, 1 actual_duration_hrs, 'On Time' trip_status, {0} recorded_at"
    rows = spark.createDataFrame([(i,) for i in ids], "id bigint")
    return rows.selectExpr(*record.format(f"timestamp_ntz'{recorded_at}'").split(", "))


def test_a_correction_leaves_trips_a_million_numbers_away_where_they_are(spark, scratch):
    table = TripTable(spark, scratch)
    table.merge(_trips(spark, [1, 2, 1_500_000], "2024-01-01"), "first")
    before = set(os.listdir(f"{scratch}/rows"))
    table.merge(_trips(spark, [1_500_000], "2024-01-02"), "second")
    (new,) = set(os.listdir(f"{scratch}/rows")) - before
    assert spark.read.parquet(f"{scratch}/rows/{new}").count() == 1
    assert table.read().count() == 3


def test_a_table_keeps_the_range_size_it_was_made_with(spark, scratch):
    TripTable(spark, scratch, range_size=10).merge(_trips(spark, range(40), "2024-01-01"), "first")
    TripTable(spark, scratch, range_size=7).merge(_trips(spark, range(5, 45), "2024-01-02"), "second")
    assert sorted(row.trip_id for row in TripTable(spark, scratch).read().collect()) == list(range(45))


def test_a_table_that_does_not_state_its_range_size_can_be_merged_into(spark, scratch):
    TripTable(spark, scratch, range_size=5_000_000).merge(_trips(spark, [1, 1_500_000, 6_000_000], "2024-01-01"), "first")
    (step,) = os.listdir(f"{scratch}/steps")
    stated = spark.read.parquet(f"{scratch}/steps/{step}")
    stated.drop("range_size").coalesce(1).write.parquet(f"{scratch}/steps/000000000001-unstated")
    table = TripTable(spark, scratch)
    table.merge(_trips(spark, [1_500_000, 1_500_001], "2024-01-02"), "second")
    assert sorted(row.trip_id for row in table.read().collect()) == [1, 1_500_000, 1_500_001, 6_000_000]
