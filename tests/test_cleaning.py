"""Cleaned tables need no second cleaning, and only ids without doubt are mended."""

from __future__ import annotations

import os

from railyard.operators.cleaning import label_repairs, reference_repairs
from railyard.plans.jobs import fleet_cleaning_run
from railyard.sources.tables import load_fleet

KEYS = {"wagons": "wagon_id", "routes": "route_id", "trips": "trip_id", "cargo": "consignment_id", "maintenance": "maintenance_id"}


def test_cleaning_twice_changes_nothing(spark, data_root, scratch):
    source = os.path.join(data_root, "sf0.001")
    repairs = fleet_cleaning_run(spark, source, f"{scratch}/first")
    assert repairs.filter("column_name = 'wagon_id'").count() and repairs.filter("column_name = 'trip_status'").count()
    assert fleet_cleaning_run(spark, f"{scratch}/first", f"{scratch}/second").isEmpty()
    before, after = (load_fleet(spark, folder).as_dict() for folder in (source, f"{scratch}/first"))
    for name, key in KEYS.items():
        assert after[name].count() == before[name].select(key).distinct().count()
        assert after[name].columns == before[name].columns


def test_labels_take_the_most_frequent_spelling(spark):
    values = ["coal", "Coal ", " Coal", "COAL", "ore", "Ore", None, "  ", "Steel"]
    found = label_repairs(spark.createDataFrame([(v,) for v in values], "kind string"), "kind")
    assert sorted(map(tuple, found.collect())) == [
        ("  ", "", 1), (" Coal", "Coal", 1), ("COAL", "Coal", 1), ("Coal ", "Coal", 1), ("coal", "Coal", 1), ("ore", "Ore", 1),
    ]


def test_only_ids_without_doubt_are_mended(spark):
    ids = spark.createDataFrame([("W1",), ("W2",), ("w2",), ("W3",)], "id string")
    table = spark.createDataFrame([(v,) for v in ["W1", "w1", "w1", " W1", "w2 ", "w2", "W9", None]], "id string")
    assert sorted(map(tuple, reference_repairs(table, "id", ids).collect())) == [(" W1", "W1", 1), ("w1", "W1", 2)]
