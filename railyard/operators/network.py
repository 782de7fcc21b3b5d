"""The station network formed by the routes: connected parts and shortest distances.

Both are iterative graph computations written as repeated DataFrame joins
(one hop per round) that stop when a round changes nothing. Each round's
result is checkpointed to the session's checkpoint folder, so the lineage
stays one round long and a lost executor only recomputes the last round.
The route table is fixed-size, so the number of rounds is bounded by the
number of stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.curation import latest_trips


def _stations(routes: DataFrame) -> DataFrame:
    return (
        routes.select(F.col("source").alias("station"))
        .unionByName(routes.select(F.col("destination").alias("station")))
        .filter(F.col("station").isNotNull())
        .distinct()
    )


def _undirected_edges(routes: DataFrame) -> DataFrame:
    e = routes.select(F.col("source").alias("a"), F.col("destination").alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def station_components(routes: DataFrame) -> DataFrame:
    """``station, component``: the smallest station name (code-point order) of its connected part.

    Minimum-label propagation with pointer jumping: every round a station takes
    the smallest label among itself and its neighbours, then the label of its
    label; labels only decrease, so the loop ends when no label changes.
    """
    edges = _undirected_edges(routes).checkpoint()
    labels = _stations(routes).select("station", F.col("station").alias("label")).checkpoint()
    while True:
        offered = edges.join(labels.withColumnRenamed("station", "a"), "a").select(F.col("b").alias("station"), "label")
        merged = labels.unionByName(offered).groupBy("station").agg(F.min("label").alias("label"))
        parents = merged.select(F.col("station").alias("_parent"), F.col("label").alias("_grand"))
        jumped = (
            merged.join(parents, merged.label == parents._parent, "left")
            .select("station", F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        changed = jumped.join(labels, ["station", "label"], "left_anti").limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.select("station", F.col("label").alias("component"))


def station_network_components(routes: DataFrame) -> DataFrame:
    """Each station with its component, the component's size and the routes inside it."""
    comp = station_components(routes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    route_counts = (
        routes.filter(F.col("source").isNotNull() & F.col("destination").isNotNull())
        .join(comp.withColumnRenamed("station", "source"), "source")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("routes"))
    )
    return (
        comp.join(sizes, "component")
        .join(route_counts, "component", "left")
        .select("station", "component", "component_size", F.coalesce(F.col("routes"), F.lit(0)).cast("long").alias("routes"))
    )


def station_shortest_distances(routes: DataFrame) -> DataFrame:
    """Least total distance and, among least-distance paths, fewest hops for every reachable pair.

    Frontier-based Bellman-Ford: round ``k`` extends only the pairs improved in
    round ``k - 1`` by one link, and keeps per pair the lexicographic minimum of
    ``(distance, hops)``. With non-negative lengths it converges after at most
    one round per hop of the longest optimal path.
    """
    links = (
        routes.filter(F.col("distance_km").isNotNull() & F.col("source").isNotNull() & F.col("destination").isNotNull())
        .filter(F.col("source") != F.col("destination"))
        .groupBy(F.col("source").alias("via"), F.col("destination").alias("to_station"))
        .agg(F.min(F.col("distance_km").cast("long")).alias("w"))
        .checkpoint()
    )
    best = links.select(
        F.col("via").alias("from_station"), "to_station", F.col("w").alias("distance_km"), F.lit(1).alias("hops")
    ).checkpoint()
    frontier = best
    while True:
        extended = (
            frontier.withColumnRenamed("to_station", "via")
            .join(links, "via")
            .select(
                "from_station",
                "to_station",
                (F.col("distance_km") + F.col("w")).alias("distance_km"),
                (F.col("hops") + 1).alias("hops"),
            )
            .filter(F.col("from_station") != F.col("to_station"))
        )
        merged = (
            best.unionByName(extended)
            .groupBy("from_station", "to_station")
            .agg(F.min(F.struct("distance_km", "hops")).alias("m"))
            .select("from_station", "to_station", "m.distance_km", "m.hops")
            .checkpoint()
        )
        frontier = merged.join(best, ["from_station", "to_station", "distance_km", "hops"], "left_anti").checkpoint()
        best = merged
        if frontier.limit(1).count() == 0:
            break
    return best.select("from_station", "to_station", F.col("distance_km").cast("long"), F.col("hops").cast("int"))


def usable_links(routes: DataFrame) -> DataFrame:
    """Routes of known length: ``route_id, source, destination, distance_km``."""
    return routes.filter("distance_km >= 0").select("route_id", "source", "destination", F.col("distance_km").cast("long"))


def undirected_distances(routes: DataFrame) -> DataFrame:
    """Length of the shortest path between any two stations, over routes of known length in both directions.

    Each round joins all paths found so far with each other, which doubles the
    number of routes they may have, until no path gets shorter.
    """
    links = usable_links(routes)
    ends = links.select(F.col("source").alias("from_station"), F.col("destination").alias("to_station"), "distance_km")
    back = ends.select(F.col("to_station").alias("from_station"), F.col("from_station").alias("to_station"), "distance_km")
    here = ends.select("from_station", F.col("from_station").alias("to_station"), F.lit(0).cast("long").alias("distance_km"))
    here = here.union(back.select("from_station", "from_station", F.lit(0).cast("long")))
    shortest = F.min("distance_km").alias("distance_km")
    paths = ends.union(back).union(here).groupBy("from_station", "to_station").agg(shortest).checkpoint()
    total = None
    while True:
        now = tuple(paths.agg(F.count(F.lit(1)), F.sum("distance_km")).first())
        if now == total:
            return paths
        total = now
        onward = paths.select(F.col("from_station").alias("via"), F.col("to_station").alias("end"), F.col("distance_km").alias("rest"))
        joined = paths.join(onward, F.col("to_station") == F.col("via"))
        paths = (
            joined.select("from_station", F.col("end").alias("to_station"), (F.col("distance_km") + F.col("rest")).alias("distance_km"))
            .groupBy("from_station", "to_station").agg(shortest).checkpoint()
        )


#: Stands for an unknown length: longer than all known ones together.
_UNKNOWN_KM = 1 << 40


def _reach_without(routes: DataFrame) -> DataFrame:
    """For every route and each of its ends: the stations still reached when that route is closed, with the distance.

    Returns ``route_id, side`` (0 from its source, 1 from its destination),
    ``station, km``. All closures are followed at once, one link further in each
    round, and only stations that were reached on a shorter way go on.
    """
    km = F.when(F.col("distance_km") >= 0, F.col("distance_km").cast("long")).otherwise(_UNKNOWN_KM)
    ways = F.explode(F.array(F.struct(F.col("source").alias("a"), F.col("destination").alias("b")), F.struct(F.col("destination").alias("a"), F.col("source").alias("b"))))
    links = routes.select(F.col("route_id").alias("link"), km.alias("length"), ways.alias("way")).select("link", "length", "way.*")
    here = ["route_id", "side", "station"]
    starts = F.posexplode(F.array("source", "destination")).alias("side", "station")
    reached = routes.select("route_id", starts, F.lit(0).cast("long").alias("km"), F.lit(True).alias("is_new")).checkpoint()
    while not reached.filter("is_new").isEmpty():
        onward = (
            reached.filter("is_new").join(links, (F.col("station") == F.col("a")) & (F.col("link") != F.col("route_id")))
            .select("route_id", "side", F.col("b").alias("station"), (F.col("km") + F.col("length")).alias("km"))
            .groupBy(*here).agg(F.min("km").alias("next"))
        )
        reached = reached.join(onward, here, "full").select(
            *here, F.least("km", "next").alias("km"), F.coalesce(F.col("next") < F.coalesce("km", F.col("next") + 1), F.lit(False)).alias("is_new")
        ).checkpoint()
    return reached.drop("is_new")


def route_closure_impact(routes: DataFrame, trips: DataFrame) -> DataFrame:
    """For every route, what its closure alone would do: stations cut off, length of the detour, trips affected.

    Where the closure splits the network, ``stations_cut_off`` is the number of
    stations in the smaller part, and there is no detour. Detours use routes of
    known length only, so a route may have none though nothing is cut off.
    """
    ends = routes.select("route_id", "source", "destination")
    reach = _reach_without(routes).join(ends, "route_id")
    to_end = F.when((F.col("side") == 0) & (F.col("station") == F.col("destination")), F.col("km"))
    parts = reach.groupBy("route_id").agg(
        F.min(to_end).alias("km"), F.count_if(F.col("side") == 0).alias("near"), F.count_if(F.col("side") == 1).alias("far")
    )
    runs = latest_trips(trips, ["route_id"]).groupBy("route_id").agg(F.count(F.lit(1)).alias("trips"))
    return ends.join(parts, "route_id").join(runs, "route_id", "left").select(
        "route_id",
        F.when(F.col("km").isNull(), F.least("near", "far")).otherwise(0).cast("long").alias("stations_cut_off"),
        F.when(F.col("km") < _UNKNOWN_KM, F.col("km")).alias("detour_km"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
    )
