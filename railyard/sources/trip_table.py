"""A stored trip table with one row for each trip, into which batches of records are merged.

Trips lie in ranges of ``trip_id``. A batch writes new files only for the ranges
that its records fall into, and then a small list of where each range now lies:
the step that makes the batch visible. Trips are numbered in time, so most
batches touch the last few ranges. All rows of a touched range are written
again, and one task sorts them, so a range has to be small beside a task's
memory. A table keeps the range size that it was made with. A batch that is
stopped halfway leaves the table as it was, and files of earlier steps stay, so
running readers are not disturbed. One job at a time writes a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.operators.curation import latest_trips
from railyard.sources.schemas import TRIPS
from railyard.sources.store import list_dir, path_exists

_STEP = "batch string, id_range bigint, place string, range_size bigint"

# Of tables whose steps do not say it.
_UNSTATED_RANGE_SIZE = 5_000_000


def _changes(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """The records that take effect with ``sign`` 1, and those that they replace with ``sign`` -1."""
    known = stored.select("trip_id", F.struct(*TRIPS.names).alias("old"))
    new = arrived.select("trip_id", F.struct(*TRIPS.names).alias("new")).join(known, "trip_id", "left")
    new = new.filter("old IS NULL OR new.recorded_at > old.recorded_at")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("record")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("record")))
    return new.select(F.inline(signed)).filter("record IS NOT NULL").select("sign", "record.*")


@dataclass(frozen=True)
class TripTable:
    """The trip table stored in ``folder``; in a new one, ``range_size`` trip numbers share their files."""

    spark: SparkSession
    folder: str
    range_size: int = 1_000_000

    def _steps(self) -> list[str]:
        return list_dir(self.spark, f"{self.folder}/steps")

    def _last_step(self) -> tuple[str | None, dict[int, str], int]:
        """The batch merged last, where each range lies since, and the size of ranges."""
        for name in reversed(self._steps()):
            if path_exists(self.spark, f"{self.folder}/steps/{name}/_SUCCESS"):
                rows = self.spark.read.schema(_STEP).parquet(f"{self.folder}/steps/{name}").collect()
                places = {row.id_range: row.place for row in rows if row.place}
                return rows[0].batch, places, rows[0].range_size or _UNSTATED_RANGE_SIZE
        return None, {}, self.range_size

    def _read(self, places: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder}/rows/{place}" for place in places]
        return self.spark.read.schema(TRIPS).parquet(*paths) if paths else self.spark.createDataFrame([], TRIPS)

    def read(self) -> DataFrame:
        """The current record of every trip."""
        return self._read(self._last_step()[1].values())

    def merged_batches(self) -> set[str]:
        """Names of all batches merged so far."""
        if not self._steps():
            return set()
        steps = self.spark.read.schema(_STEP).option("recursiveFileLookup", True).parquet(f"{self.folder}/steps")
        return {row.batch for row in steps.select("batch").distinct().collect()}

    def merge(self, records: DataFrame, batch: str, on_changes: Callable[[DataFrame], None] | None = None) -> None:
        """Let each record replace the stored one of its trip if it was recorded later.

        Copies and older records change nothing. ``on_changes`` gets the changes
        before they are visible: if the job stops in between, the repeated batch
        gives it the same ones again. A batch named like the last one merged is
        that batch again, and left out.
        """
        last, places, range_size = self._last_step()
        if last == batch:
            return
        id_range = F.expr(f"trip_id div {range_size}")
        # Only changes need the latest records of the batch apart from the stored ones.
        arrived = latest_trips(records).persist() if on_changes else records.select(*TRIPS.names)
        try:
            touched = [row[0] for row in arrived.select(id_range).distinct().collect()]
            stored = self._read(places[r] for r in touched if r in places)
            if on_changes:
                on_changes(_changes(arrived, stored))
            attempt = uuid.uuid4().hex
            # Rows move once, to the task that compares and writes their range.
            in_ranges = stored.union(arrived).withColumn("id_range", id_range).repartition("id_range")
            newest = F.max(F.struct("recorded_at", *[c for c in TRIPS.names if c != "recorded_at"])).alias("newest")
            merged = in_ranges.groupBy("id_range", "trip_id").agg(newest).select("id_range", *[F.col(f"newest.{c}") for c in TRIPS.names])
            merged.write.partitionBy("id_range").parquet(f"{self.folder}/rows/{attempt}")
        finally:
            if on_changes:
                arrived.unpersist()
        places |= {r: f"{attempt}/id_range={r}" for r in touched}
        rows = [(batch, r, place, range_size) for r, place in [(None, None), *sorted(places.items())]]
        steps = self._steps()
        number = int(steps[-1].split("-")[0]) + 1 if steps else 0
        self.spark.createDataFrame(rows, _STEP).coalesce(1).write.parquet(f"{self.folder}/steps/{number:012d}-{attempt}")
