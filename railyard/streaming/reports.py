"""Incremental fleet reports kept current from the streamed trip and maintenance logs.

Each report is one streaming query. Its ``foreachBatch`` sink reduces the
micro-batch to a small delta table (signed sums per report key) and writes it
to ``<out>/batch_id=<n>``. A replayed batch after a restart has the same id
and the same input, so it overwrites its own delta with identical rows:
nothing is lost or counted twice. Reading a report sums all deltas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from railyard.functions import delay_hours, percent, round_ratio, title_label, trim_space
from railyard.operators.curation import latest_trips
from railyard.operators.delays import week_start
from railyard.operators.loading import trip_load
from railyard.operators.utilization import classify_against_mean
from railyard.operators.maintenance import RISK_LABELS
from railyard.sources.schemas import TRIPS
from railyard.sources.store import path_exists
from railyard.sources.trip_table import TripTable

DeltaFn = Callable[[DataFrame], DataFrame]


def start_delta_query(
    stream: DataFrame,
    to_delta: DeltaFn,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query writing ``to_delta(micro_batch)`` to ``out_dir/batch_id=<n>`` per batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        to_delta(batch).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return _start(stream.writeStream.foreachBatch(sink).outputMode(output_mode), checkpoint, available_now)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_change_query(records: DataFrame, to_delta: DeltaFn, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a query writing ``to_delta(changes)`` per batch, ``changes`` being signed trip records.

    Each batch is merged into a trip table beside ``out_dir``. Records that take
    effect there have ``sign`` 1, the ones that they replace -1, so signed sums
    over all batches are sums over the current record of every trip. The delta
    is written before the merge counts; a batch repeated after a stop either
    finds the table as it was and writes the same delta, or is left out.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        def write(changes: DataFrame) -> None:
            to_delta(changes).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

        TripTable(batch.sparkSession, f"{out_dir}_trips").merge(batch, str(batch_id), write)

    return _start(records.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_deltas(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All deltas written so far, with their ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(out_dir)


# Trip state -------------------------------------------------------------------------------

def start_trip_latest_state(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the current record of every trip in a stored table that has one row for each."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        TripTable(batch.sparkSession, out_dir).merge(batch, str(batch_id))

    return _start(records.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_trip_latest_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current trip table."""
    return TripTable(spark, out_dir).read()


# Route and zone delays ---------------------------------------------------------------------

ROUTE_DELTA = T.StructType(
    [T.StructField("route_id", T.StringType()), T.StructField("delay_hr", T.IntegerType()), T.StructField("n", T.LongType())]
)


def route_delay_delta(changes: DataFrame) -> DataFrame:
    """Signed trip counts per (route, delay hours): enough for counts, rates, means and maxima."""
    return changes.groupBy("route_id", delay_hours().alias("delay_hr")).agg(F.sum(F.col("sign").cast("long")).alias("n"))


def start_route_delays(records: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep route delay measures current (also the input of the zone report)."""
    return start_change_query(records, route_delay_delta, out_dir, checkpoint, **kw)


def _route_measures(spark: SparkSession, out_dir: str) -> DataFrame:
    net = read_deltas(spark, out_dir, ROUTE_DELTA).groupBy("route_id", "delay_hr").agg(F.sum("n").alias("n"))
    net = net.filter(F.col("n") != 0)
    d, n = F.col("delay_hr"), F.col("n")
    return net.groupBy("route_id").agg(
        F.sum(n).alias("total_trips"),
        F.sum(F.when(d > 0, n).otherwise(0)).alias("delayed_trips"),
        F.sum(d.cast("long") * n).alias("delay_sum"),
        F.sum(F.when(d.isNotNull(), n).otherwise(0)).alias("delay_count"),
        F.max(F.when(n > 0, d)).alias("max_delay_hr"),
    ).filter(F.col("total_trips") > 0)


def read_route_delays(spark: SparkSession, out_dir: str, routes: DataFrame) -> DataFrame:
    """Route delay report over the current record of every trip seen so far."""
    m = _route_measures(spark, out_dir).join(routes, "route_id", "inner")
    return m.select(
        "route_id",
        "source",
        "destination",
        F.col("total_trips").cast("long"),
        F.col("delayed_trips").cast("long").alias("delay_trips"),
        percent("delayed_trips", "total_trips").alias("delay_percentage"),
        round_ratio("delay_sum", "delay_count").alias("avg_delay_hr"),
        F.col("max_delay_hr").cast("int"),
    )


def read_zone_delays(spark: SparkSession, out_dir: str, routes: DataFrame) -> DataFrame:
    """Zone delay report over the current record of every trip seen so far."""
    m = _route_measures(spark, out_dir).join(routes.select("route_id", "zone"), "route_id", "inner")
    z = m.groupBy(title_label("zone").alias("zone")).agg(
        F.sum("total_trips").alias("total_trips"),
        F.sum("delayed_trips").alias("delayed_trips"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_count").alias("delay_count"),
    )
    return z.select(
        "zone",
        F.col("total_trips").cast("long"),
        F.col("delayed_trips").cast("long").alias("delay_trips"),
        percent("delayed_trips", "total_trips").alias("delay_percentage"),
        round_ratio("delay_sum", "delay_count").alias("avg_delay_hr"),
    )


# Weekly route delay trend ------------------------------------------------------------------

WEEK_DELTA = T.StructType(
    [
        T.StructField("route_id", T.StringType()),
        T.StructField("week_start", T.DateType()),
        T.StructField("n", T.LongType()),
        T.StructField("delayed", T.LongType()),
        T.StructField("delay_sum", T.LongType()),
        T.StructField("delay_count", T.LongType()),
    ]
)


def route_week_delta(changes: DataFrame) -> DataFrame:
    """Signed trips, delayed trips and delay sums per (route, week of departure).

    A re-sent trip that moved to another week or route retracts itself from
    the old group and adds itself to the new one.
    """
    sign, d = F.col("sign").cast("long"), delay_hours()
    return changes.groupBy("route_id", week_start().alias("week_start")).agg(
        F.sum(sign).alias("n"),
        F.sum(F.when(d > 0, sign).otherwise(0)).alias("delayed"),
        F.sum(F.coalesce(d.cast("long"), F.lit(0)) * sign).alias("delay_sum"),
        F.sum(F.when(d.isNotNull(), sign).otherwise(0)).alias("delay_count"),
    )


def start_route_delay_trend(records: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep weekly route delay measures current; no watermark, so late records still update their week."""
    return start_change_query(records, route_week_delta, out_dir, checkpoint, **kw)


def read_route_delay_trend(spark: SparkSession, out_dir: str, routes: DataFrame) -> DataFrame:
    """Delay rate and mean delay per known route and week over the current record of every trip."""
    g = read_deltas(spark, out_dir, WEEK_DELTA).groupBy("route_id", "week_start").agg(
        F.sum("n").alias("total_trips"),
        F.sum("delayed").alias("delayed_trips"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_count").alias("delay_count"),
    )
    m = g.filter(F.col("total_trips") > 0).join(routes, "route_id", "inner")
    return m.select(
        "route_id",
        "source",
        "destination",
        "week_start",
        F.col("total_trips").cast("long"),
        F.col("delayed_trips").cast("long"),
        percent("delayed_trips", "total_trips").alias("delay_pct"),
        round_ratio("delay_sum", "delay_count").alias("avg_delay_hr"),
    )


# Trips per wagon ---------------------------------------------------------------------------

WAGON_DELTA = T.StructType([T.StructField("wagon_id", T.StringType()), T.StructField("n", T.LongType())])


def wagon_trip_delta(changes: DataFrame) -> DataFrame:
    """Signed trip counts per wagon id; a trip that changes wagon moves between groups."""
    return changes.groupBy("wagon_id").agg(F.sum(F.col("sign").cast("long")).alias("n"))


def start_trips_per_wagon(records: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    return start_change_query(records, wagon_trip_delta, out_dir, checkpoint, **kw)


def read_trips_per_wagon(spark: SparkSession, out_dir: str) -> DataFrame:
    g = read_deltas(spark, out_dir, WAGON_DELTA).groupBy("wagon_id").agg(F.sum("n").alias("total_trips"))
    return g.filter(F.col("total_trips") > 0).select("wagon_id", F.col("total_trips").cast("long"))


# Daily delay windows -----------------------------------------------------------------------

DAY_DELTA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("n", T.LongType()),
        T.StructField("delayed", T.LongType()),
    ]
)


def daily_delay_delta(changes: DataFrame) -> DataFrame:
    """Signed trips and delayed trips per one-day tumbling window of departure."""
    sign = F.col("sign").cast("long")
    return changes.groupBy(F.window("departure_time", "1 day").alias("w")).agg(
        F.sum(sign).alias("n"), F.sum(F.when(delay_hours() > 0, sign).otherwise(0)).alias("delayed")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "delayed")


def start_daily_delay_windows(records: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep one-day windows current with no watermark: late records still update their day."""
    return start_change_query(records, daily_delay_delta, out_dir, checkpoint, **kw)


def read_daily_delay_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    g = read_deltas(spark, out_dir, DAY_DELTA).groupBy("window_start", "window_end").agg(
        F.sum("n").alias("total_trips"), F.sum("delayed").alias("delayed_trips")
    )
    return g.filter(F.col("total_trips") > 0).select(
        "window_start",
        "window_end",
        F.col("total_trips").cast("long"),
        F.col("delayed_trips").cast("long"),
        percent("delayed_trips", "total_trips").alias("delay_pct"),
    )


# Maintenance risk --------------------------------------------------------------------------

TOTALS_DELTA = T.StructType([T.StructField("wagon_id", T.StringType()), T.StructField("total_downtime", T.LongType())])


def start_maintenance_totals(events: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep each wagon's total downtime current; each ``maintenance_id`` counts once.

    Streaming de-duplication remembers every id seen, so a re-sent event is
    dropped whenever it arrives; the running totals are emitted in update mode
    and upserted per batch.
    """
    distinct_events = events.dropDuplicates(["maintenance_id"])
    totals = distinct_events.groupBy("wagon_id").agg(F.sum(F.col("downtime_days").cast("long")).alias("total_downtime"))
    return start_delta_query(totals, lambda b: b, out_dir, checkpoint, output_mode="update", **kw)


def read_maintenance_risk(spark: SparkSession, out_dir: str, high: str = "1.5", low: str = "0.7") -> DataFrame:
    """Risk labels over each wagon's newest total (labels depend on the current mean)."""
    d = read_deltas(spark, out_dir, TOTALS_DELTA)
    # One row per wagon and batch that changed it; the newest batch holds the running total.
    current = d.groupBy("wagon_id").agg(F.max_by("total_downtime", "batch_id").alias("total_downtime"))
    labelled = classify_against_mean(current, "total_downtime", high, low, RISK_LABELS, inclusive=False)
    return labelled.select("wagon_id", "total_downtime", F.col("_label").alias("maintenance_risk"))


# Load check before dispatch -----------------------------------------------------------------

OPEN_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("newest", T.StructType([
            T.StructField("recorded_at", T.TimestampNTZType()),
            T.StructField("wagon_id", T.StringType()),
            T.StructField("is_open", T.BooleanType()),
        ])),
        T.StructField("was_open", T.BooleanType()),
    ]
)


def open_trip_delta(records: DataFrame) -> DataFrame:
    """Per trip of a micro-batch: its newest record, and whether any of its records is open.

    A record is open before arrival unless the trip is cancelled.
    """
    cancelled = F.coalesce(F.lower(trim_space("trip_status")) == "cancelled", F.lit(False))
    is_open = F.col("arrival_time").isNull() & ~cancelled
    return records.groupBy("trip_id").agg(
        F.max(F.struct("recorded_at", "wagon_id", is_open.alias("is_open"))).alias("newest"), F.max(is_open).alias("was_open")
    )


def start_dispatch_load_check(records: DataFrame, out_dir: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the trips to check; both measures are maxima, so any micro-batch split gives the same."""
    return start_delta_query(records, open_trip_delta, out_dir, checkpoint, **kw)


def read_dispatch_load_check(spark: SparkSession, out_dir: str, cargo: DataFrame, wagons: DataFrame) -> DataFrame:
    """Trips seen open whose load exceeds their wagon's capacity, or whose capacity is unknown.

    ``excess_tons`` is what has to be unloaded, ``still_open`` whether there is still time to.
    """
    seen = read_deltas(spark, out_dir, OPEN_TRIPS).groupBy("trip_id").agg(F.max("newest").alias("newest"), F.max("was_open").alias("was_open"))
    checked = seen.filter("was_open").select("trip_id", "newest.wagon_id", F.col("newest.is_open").alias("still_open"))
    loads = trip_load(cargo).filter("total_load_tons IS NOT NULL")
    found = checked.join(loads, "trip_id").join(wagons.select("wagon_id", "capacity_tons"), "wagon_id", "left")
    excess = (F.col("total_load_tons") - F.col("capacity_tons")).cast("decimal(22,2)")
    return found.withColumn("excess_tons", excess).filter("excess_tons IS NULL OR excess_tons > 0").select(
        "trip_id", "wagon_id", "capacity_tons", F.col("total_load_tons").alias("load_tons"), "excess_tons", "still_open"
    )

# Overdue trips ------------------------------------------------------------------------------

JUDGED_TRIPS = T.StructType([*TRIPS.fields, T.StructField("is_overdue", T.BooleanType())])


def _alert_time() -> tuple[Column, Column]:
    """When a trip should have arrived, and when that it has not can be known from its record."""
    due = F.col("departure_time") + F.make_dt_interval(hours=F.col("planned_duration_hrs"))
    return due, F.greatest(due, F.col("recorded_at"))


def start_overdue_trips(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raise an alert as soon as the log has passed the time by which an open trip should have arrived.

    Records must come in order of ``recorded_at``. Each micro-batch stores the
    trips it finds overdue together with the open ones that are not due yet;
    the next batch takes these up again. An open record is settled by any later
    record of its trip that was written in time. A batch that is repeated after
    a stop reads the same earlier batch and overwrites only its own result.
    """
    spark = records.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = read_deltas(spark, out_dir, JUDGED_TRIPS).filter(F.col("batch_id") < batch_id)
        waiting = earlier.filter((F.col("batch_id") == batch_id - 1) & ~F.col("is_overdue"))
        written_by = batch.agg(F.max("recorded_at")).first()[0]
        known = batch.select(*TRIPS.names).union(waiting.select(*TRIPS.names)).distinct()
        followed_by = F.lead("recorded_at").over(Window.partitionBy("trip_id").orderBy("recorded_at"))
        cancelled = F.coalesce(F.lower(trim_space("trip_status")) == "cancelled", F.lit(False))
        _, alert = _alert_time()
        unsettled = known.withColumn("followed_by", followed_by).filter(
            F.col("arrival_time").isNull() & ~cancelled & F.col("planned_duration_hrs").isNotNull()
            & (F.col("followed_by").isNull() | (F.col("followed_by") > alert))
        )
        overdue = F.coalesce(alert < F.lit(written_by).cast("timestamp_ntz"), F.lit(False))
        judged = unsettled.select(*TRIPS.names, overdue.alias("is_overdue"))
        new = judged.join(earlier.filter("is_overdue").select("trip_id"), "trip_id", "left_anti")  # one alert for each trip
        new.select(*JUDGED_TRIPS.names).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return _start(records.writeStream.foreachBatch(sink), checkpoint, available_now)


def read_overdue_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts so far, one for each trip: its earliest. It stays when the trip arrives later."""
    due, alert = _alert_time()
    columns = ["wagon_id", "route_id", "departure_time", "due_time"]
    alerts = read_deltas(spark, out_dir, JUDGED_TRIPS).filter("is_overdue").withColumns({"due_time": due, "alert_time": alert})
    first = F.min(F.struct("alert_time", *columns)).alias("first")
    return alerts.groupBy("trip_id").agg(first).select("trip_id", *[f"first.{c}" for c in columns], "first.alert_time")
