"""A small hand-built fleet for edge-case tests.

All rows are made up for the tests. Trip 1 is first recorded while in
transit and later completed; trip 2's completed record is re-sent as an
exact copy; consignment 4 is re-sent as an exact copy.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from railyard.sources.schemas import SCHEMAS


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


WAGONS = [
    ("w1", "BOXN", 60, d("2020-01-01"), "Active", 6),
    ("w2", "FLAT", 60, d("2021-01-01"), "active", 5),
    ("w3", "TANKER", 70, d("2022-01-01"), "Active", 4),
    ("w4", "FLAT", 65, d("2015-01-01"), "Under Maintenance", 11),
]

ROUTES = [
    ("r1", "A", "B", 500, "North"),
    ("r2", "A", "B", 900, "South"),
    ("r3", "B", "C", 700, " south"),
]

_REC = ts("2024-02-01 00:00:00")

TRIPS = [
    # trip 1: an earlier in-transit record, then the completed one
    (1, "w1", "r1", ts("2024-01-01 00:50:00"), None, 3, None, "In Transit", ts("2024-01-01 01:00:00")),
    (1, "w1", "r1", ts("2024-01-01 00:50:00"), ts("2024-01-01 10:50:00"), 3, 10, "Delayed", _REC),
    (2, "w1", "r1", ts("2024-01-01 12:10:00"), ts("2024-01-02 00:10:00"), 4, 12, "Delayed", _REC),
    (2, "w1", "r1", ts("2024-01-01 12:10:00"), ts("2024-01-02 00:10:00"), 4, 12, "Delayed", _REC),
    (3, "w1", "r2", ts("2024-01-01 22:50:00"), ts("2024-01-02 03:50:00"), 7, 5, "On Time", _REC),
    (4, "w2", "r2", ts("2024-01-05 08:00:00"), ts("2024-01-05 14:00:00"), 6, 6, None, _REC),
    (5, "w2", None, ts("2024-01-05 08:00:00"), ts("2024-01-05 12:00:00"), 3, 4, "On Time", _REC),
    (6, None, "r2", ts("2024-01-06 00:00:00"), None, 5, None, "Delayed", _REC),
]

CARGO = [
    (1, 1, "Coal", Decimal("20.10")),
    (2, 1, "Steel", Decimal("20.30")),
    (3, 1, "Grain", Decimal("19.60")),
    (4, 2, "Coal", Decimal("21.00")),
    (4, 2, "Coal", Decimal("21.00")),
    (5, 2, "Coal", Decimal("21.00")),
    (6, 3, "Steel", Decimal("61.00")),
    (7, 4, "Grain", Decimal("41.00")),
    (8, 6, "Coal", Decimal("10.00")),
]

MAINTENANCE = [
    ("m1", "w1", d("2024-02-01"), "Preventive", 4, None),
    ("m2", "w1", d("2024-03-01"), "Corrective", 6, "made-up remark"),
    ("m3", "w2", d("2024-02-10"), "Preventive", 3, None),
    ("m4", "w4", d("2024-02-15"), "Preventive", 20, None),
    ("m4", "w4", d("2024-02-15"), "Preventive", 20, None),
]


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def fleet(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "wagons": frame(spark, "wagons", WAGONS),
        "routes": frame(spark, "routes", ROUTES),
        "trips": frame(spark, "trips", TRIPS),
        "cargo": frame(spark, "cargo", CARGO),
        "maintenance": frame(spark, "maintenance", MAINTENANCE),
    }
