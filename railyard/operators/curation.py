"""Reduce raw, re-sent records to one current row per id.

The trip log carries several records per trip (an ``In Transit`` record
followed by the completed one) and exact re-sent copies. Every trip analysis
reads *the latest record of each trip_id*: the record with the greatest
``recorded_at``. ``(trip_id, recorded_at)`` identifies a record, so the choice
is never ambiguous.

Cargo and maintenance rows repeat only as exact copies, so each id is counted
once by grouping on the id together with the columns a query needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.sources.schemas import TRIP_COLUMNS


def latest_trips(trips: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``trip_id``: its record with the greatest ``recorded_at``.

    ``columns`` optionally narrows the output (``trip_id`` is always kept) so
    the Parquet scan reads only what the caller needs.

    Plan: a grouped ``max`` of the struct ``(recorded_at, other columns)``.
    Structs compare field by field, so the maximum is the newest record; two
    records with the same ``recorded_at`` are exact copies, so the choice is
    never ambiguous. The aggregate runs partially before the shuffle, so
    re-sent copies of a record collapse map-side and a trip with a huge
    number of copies never lands in one task.
    """
    keep = list(TRIP_COLUMNS) if columns is None else ["trip_id", *[c for c in columns if c != "trip_id"]]
    rest = [c for c in keep if c not in ("trip_id", "recorded_at")]
    newest = F.max(F.struct(F.col("recorded_at"), *[F.col(c) for c in rest])).alias("_newest")
    return trips.groupBy("trip_id").agg(newest).select(
        *[F.col("trip_id") if c == "trip_id" else F.col(f"_newest.{c}").alias(c) for c in keep]
    )


def trip_view(trips: DataFrame, columns: Sequence[str], curated: bool = False) -> DataFrame:
    """``latest_trips(trips, columns)``, or just the projection when ``trips`` is already curated.

    Operators that combine several trip measures curate once, with the union
    of the columns they need, and pass ``curated=True`` to the helpers, so the
    trip log is de-duplicated (one shuffle) once per query.
    """
    if curated:
        return trips.select("trip_id", *[c for c in columns if c != "trip_id"])
    return latest_trips(trips, columns)


def one_per_id(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Rows of ``df`` counted once per ``key``, projected to ``key`` and ``columns``.

    Relies on the table's promise that rows equal in ``key`` are exact copies:
    grouping on the key together with the needed columns keeps one row per key
    while reading only those columns. The hash aggregate combines copies
    map-side, so a heavily re-sent row costs no skew.
    """
    cols = [key, *[c for c in columns if c != key]]
    return df.select(*cols).distinct()


def distinct_maintenance(maintenance: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Maintenance events, each ``maintenance_id`` once."""
    return one_per_id(maintenance, "maintenance_id", columns)


def distinct_cargo(cargo: DataFrame, columns: Sequence[str], parts: int | None = None) -> DataFrame:
    """Cargo consignments, each ``consignment_id`` once; ``columns`` include ``trip_id``.

    Nearly all rows differ, so looking for copies before the shuffle would hold
    a whole input split in memory and save nothing. Rows go to their trip's
    partition first, one of ``parts`` if given. Copies meet there, and what is
    then counted or summed for each trip needs no other shuffle.
    """
    rows = cargo.select("consignment_id", *[c for c in columns if c != "consignment_id"])
    return one_per_id(rows.repartition(*([parts] if parts else []), "trip_id"), "consignment_id", columns)
