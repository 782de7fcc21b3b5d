"""What routes, wagons and loading each add to the delay of trips.

A wagon that runs on bad routes looks bad itself. Here all trips are explained
at once by one effect for each route, wagon and load class, so each is judged
with the others held equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import delay_hours
from railyard.operators.curation import latest_trips
from railyard.operators.loading import load_class, trip_load
from railyard.sources.store import materialize

#: How strongly effects are pulled towards 0: as by so many trips without any delay of their own.
PULL = 10.0
_TOLERANCE = 1e-6


def explained_trips(trips: DataFrame, cargo: DataFrame, wagons: DataFrame) -> DataFrame:
    """``route``, ``wagon``, ``load`` and ``delay`` of each trip that has a route, a wagon and a delay.

    ``load`` is the exact load class, or ``unknown`` without cargo or a registered wagon.
    """
    known = latest_trips(trips, ["route_id", "wagon_id", "planned_duration_hrs", "actual_duration_hrs"]).filter(
        F.col("route_id").isNotNull() & F.col("wagon_id").isNotNull() & delay_hours().isNotNull()
    )
    loads = trip_load(cargo).withColumn("has_cargo", F.lit(True))
    registered = wagons.select("wagon_id", "capacity_tons", F.lit(True).alias("registered"))
    joined = known.join(loads, "trip_id", "left").join(registered, "wagon_id", "left")
    load = F.when(F.col("has_cargo") & F.col("registered"), load_class()).otherwise("unknown")
    return joined.select(F.col("route_id").alias("route"), F.col("wagon_id").alias("wagon"), load.alias("load"), delay_hours().alias("delay"))


@dataclass(frozen=True)
class _Levels:
    """All routes and load classes: names, trips and summed delay, and the trips each route has in each load class."""

    routes: list[str]
    loads: list[str]
    trips: np.ndarray
    delay: np.ndarray
    crossing: np.ndarray

    @classmethod
    def of(cls, cells: DataFrame) -> _Levels:
        found = cells.groupBy("route", "load").agg(F.sum("n").alias("n"), F.sum("delay").alias("delay")).toArrow().to_pydict()
        routes, route = np.unique(np.array(found["route"], object), return_inverse=True)
        loads, load = np.unique(np.array(found["load"], object), return_inverse=True)
        n, delay = np.zeros((2, len(routes), len(loads)))
        n[route, load], delay[route, load] = found["n"], found["delay"]
        both = lambda table: np.concatenate([table.sum(axis=1), table.sum(axis=0)])
        return cls(routes.tolist(), loads.tolist(), both(n), both(delay), n)

    def parts(self) -> tuple[slice, slice]:
        return slice(0, len(self.routes)), slice(len(self.routes), len(self.trips))


def _through_wagons(values: np.ndarray) -> Callable:
    """Spread ``values`` of routes and load classes over the wagons that ran with them, and back."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(values))
        for batch in batches:
            if len(batch):
                cells = batch["cells"].flatten()
                level, n = (cells.field(name).to_numpy() for name in ("level", "n"))
                sizes = batch["cells"].value_lengths().to_numpy()
                sums = np.add.reduceat(n * values[level], np.cumsum(sizes) - sizes)
                pulled = sums / (batch["n"].to_numpy() + PULL)
                total += np.bincount(level, n * np.repeat(pulled, sizes), len(values))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"level": used, "value": total[used]})

    return spread


def _centred(values: np.ndarray, levels: _Levels) -> np.ndarray:
    """``values`` divided by trips and pull, moved so that the mean over trips is 0 for routes and for load classes."""
    weight, result = levels.trips + PULL, values / (levels.trips + PULL)
    for part in levels.parts():
        n = levels.trips[part]
        result[part] -= n / weight[part] * (n @ result[part]) / (n @ (n / weight[part]))
    return result


def _solve(apply: Callable[[np.ndarray], np.ndarray], target: np.ndarray, levels: _Levels) -> np.ndarray:
    """The centred effects ``x`` with ``apply(x) = target``, by conjugate gradients.

    ``apply`` stretches every vector at least by ``PULL``, so what is left of the
    target bounds the error of each effect.
    """
    effects, left = np.zeros(len(target)), target
    step = near = _centred(left, levels)
    size = left @ near
    limit = max(_TOLERANCE * PULL, 1e-14 * float(np.linalg.norm(target)))
    while np.linalg.norm(near * (levels.trips + PULL)) > limit:
        moved = apply(step)
        length = size / (step @ moved)
        effects, left = effects + length * step, left - length * moved
        near = _centred(left, levels)
        size, before = left @ near, size
        step = near + size / before * step
    return effects


def delay_drivers(trips: DataFrame, cargo: DataFrame, wagons: DataFrame, folder: str) -> DataFrame:
    """Per route, wagon and load class: trips, their mean delay, and the mean delay to expect with all else equal.

    The effects are the ones that leave the least squared error over all trips
    plus ``PULL`` times the squared effects, each factor's effects having mean 0
    over trips. Trips are first summed to one row for each wagon, stored below
    ``folder``. Every round reads those rows once and returns one number for each
    route and load class, whose effects are solved for; those of wagons follow
    from them within Spark. Memory grows with the number of routes, not of
    wagons or trips.
    """
    spark = trips.sparkSession
    cells = explained_trips(trips, cargo, wagons).groupBy("wagon", "route", "load").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("delay").cast("long")).alias("delay"))
    cells = materialize(cells, f"{folder}/cells")
    levels = _Levels.of(cells)
    all_trips = levels.crossing.sum()
    if not all_trips:
        return spark.createDataFrame([], "factor string, level string, trips bigint, avg_delay_hr double, adjusted_delay_hr double")
    mean = levels.delay[levels.parts()[0]].sum() / all_trips
    names = [("route", name) for name in levels.routes] + [("load", name) for name in levels.loads]
    numbered = spark.createDataFrame([(*name, i) for i, name in enumerate(names)], "factor string, name string, level int")

    by_level = cells.select("wagon", "n", "delay", F.explode(F.create_map(F.lit("route"), "route", F.lit("load"), "load")).alias("factor", "name"))
    by_level = by_level.groupBy("wagon", "factor", "name").agg(F.sum("n").alias("n"), F.sum("delay").alias("delay")).join(numbered, ["factor", "name"])
    of_route = F.col("factor") == "route"
    rows = by_level.groupBy("wagon").agg(
        F.sum(F.when(of_route, F.col("n"))).alias("n"), F.sum(F.when(of_route, F.col("delay"))).alias("delay"), F.collect_list(F.struct("level", "n")).alias("cells")
    )
    rows = materialize(rows, f"{folder}/wagons")

    # What wagons take up: their own mean delays, and the shift that keeps the mean of their effects at 0.
    excess, pulled = F.col("delay") - mean * F.col("n"), F.col("n") / (F.col("n") + PULL)
    sums = rows.agg(F.sum(pulled * F.col("n")), F.sum(pulled * excess)).first()
    cell = F.explode("cells").alias("cell")
    taken = rows.select(pulled.alias("share"), (excess / (F.col("n") + PULL)).alias("effect"), cell).groupBy("cell.level").agg(
        F.sum(F.col("share") * F.col("cell.n")).alias("share"), F.sum(F.col("effect") * F.col("cell.n")).alias("effect")
    ).toArrow()
    share, effect = np.zeros((2, len(names)))
    share[taken["level"]], effect[taken["level"]] = taken["share"], taken["effect"]
    routes, loads = levels.parts()

    def apply(x: np.ndarray) -> np.ndarray:
        found = rows.select("n", "cells").mapInArrow(_through_wagons(x), "level bigint, value double").groupBy("level").agg(F.sum("value").alias("value")).toArrow()
        result = (levels.trips + PULL) * x + share * (share @ x) / sums[0]
        result[routes] += levels.crossing @ x[loads]
        result[loads] += levels.crossing.T @ x[routes]
        result[found["level"].to_numpy()] -= found["value"].to_numpy()
        return result

    target = levels.delay - mean * levels.trips - effect + share * sums[1] / sums[0]
    effects = _solve(apply, target, levels)

    shift = (sums[1] - share @ effects) / sums[0]
    known = spark.createDataFrame(
        [(*name, i, int(n), float(d / n), float(mean + e)) for i, (name, n, d, e) in enumerate(zip(names, levels.trips, levels.delay, effects, strict=True))],
        "factor string, name string, level int, trips bigint, avg_delay_hr double, adjusted_delay_hr double",
    )
    explained = rows.select("wagon", "n", "delay", cell).join(known.select(F.col("level").alias("of"), (F.col("adjusted_delay_hr") - mean).alias("effect")), F.col("cell.level") == F.col("of"))
    explained = explained.groupBy("wagon", "n", "delay").agg(F.sum(F.col("cell.n") * F.col("effect")).alias("explained"))
    own = (excess - F.col("explained") - shift * F.col("n")) / (F.col("n") + PULL)
    of_wagons = explained.select(F.lit("wagon").alias("factor"), F.col("wagon").alias("level"), F.col("n").alias("trips"), (F.col("delay") / F.col("n")).alias("avg_delay_hr"), (mean + own).alias("adjusted_delay_hr"))
    return of_wagons.union(known.select("factor", "name", "trips", "avg_delay_hr", "adjusted_delay_hr"))
