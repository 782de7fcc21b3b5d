"""Predictive models trained with Spark ML on features built by the fleet operators.

Both models are ``pyspark.ml`` pipelines (string indexing, one-hot encoding,
vector assembly, logistic regression), so feature building, training and
scoring all run distributed. Each stage of a pipeline reads the features again,
so they are stored once. Train and test sets are split by time: the model
learns from the earlier part of the history and is scored on the later part,
as it would be used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.functions import delay_hours, title_label, trim_space, upper_label
from railyard.operators.curation import distinct_maintenance, latest_trips
from railyard.operators.health import with_last_maintenance
from railyard.operators.loading import trip_load
from railyard.sources.store import materialize, run_dir


def _classifier(categorical: list[str], numeric: list[str], label: str):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=numeric, outputCol="_numeric"),
        StandardScaler(inputCol="_numeric", outputCol="_scaled"),
        VectorAssembler(inputCols=[*encoded, "_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages)


def _positive_probability(scored: DataFrame) -> F.Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(scored["probability"])[1]


def trip_delay_features(
    trips: DataFrame, routes: DataFrame, wagons: DataFrame, cargo: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """One row per latest trip: its features, and the label ``delayed``, null while the delay is not known.

    Features known at dispatch: route, zone and distance; wagon type, capacity
    and age; planned hours; departure month, weekday and hour; load as a share
    of capacity; days since the wagon's last maintenance.
    """
    t = latest_trips(
        trips, ["wagon_id", "route_id", "departure_time", "planned_duration_hrs", "actual_duration_hrs"]
    ).withColumn("delay_hr", delay_hours())
    r = routes.select("route_id", "distance_km", title_label("zone").alias("zone"))
    w = wagons.select("wagon_id", upper_label("wagon_type").alias("wagon_type"), "capacity_tons", "wagon_age_years")
    j = (
        with_last_maintenance(t, maintenance)
        .join(trip_load(cargo), "trip_id", "left")
        .join(r, "route_id", "left")
        .join(w, "wagon_id", "left")
    )
    cap = F.col("capacity_tons")
    load_share = F.when(cap > 0, F.col("total_load_tons").cast("double") / cap)
    return j.select(
        "trip_id",
        "departure_time",
        (F.col("delay_hr") > 0).cast("double").alias("delayed"),
        F.coalesce(F.col("route_id"), F.lit("unknown")).alias("route_id"),
        F.coalesce(F.col("zone"), F.lit("unknown")).alias("zone"),
        F.coalesce(F.col("wagon_type"), F.lit("unknown")).alias("wagon_type"),
        F.coalesce(F.col("distance_km"), F.lit(0)).cast("double").alias("distance_km"),
        F.coalesce(cap, F.lit(0)).cast("double").alias("capacity_tons"),
        F.coalesce(F.col("wagon_age_years"), F.lit(0)).cast("double").alias("wagon_age_years"),
        F.coalesce(F.col("planned_duration_hrs"), F.lit(0)).cast("double").alias("planned_hours"),
        F.month("departure_time").cast("double").alias("month"),
        F.dayofweek("departure_time").cast("double").alias("weekday"),
        F.hour("departure_time").cast("double").alias("hour"),
        F.coalesce(load_share, F.lit(0.0)).alias("load_share"),
        F.col("total_load_tons").isNull().cast("double").alias("no_cargo"),
        F.coalesce(F.col("days_since_maintenance"), F.lit(3650)).cast("double").alias("days_since_maintenance"),
    )


def _time_split(df: DataFrame, time_col: str, train_fraction: float) -> DataFrame:
    """Tag rows ``train`` before the ``train_fraction`` quantile of ``time_col``, else ``test``."""
    if isinstance(df.schema[time_col].dataType, (T.TimestampNTZType, T.TimestampType)):
        epoch = F.lit(dt.datetime(1970, 1, 1)).cast(df.schema[time_col].dataType)
        t = F.timestamp_diff("SECOND", epoch, F.col(time_col)).cast("double")
    else:
        t = F.col(time_col).cast("double")
    cutoff = df.agg(F.percentile_approx(t, train_fraction, 10_000).alias("_cut"))
    # The cutoff is a single-row aggregate.
    return df.crossJoin(F.broadcast(cutoff)).withColumn(
        "split", F.when(t < F.col("_cut"), "train").otherwise("test")
    ).drop("_cut")


def trip_delay_model(
    trips: DataFrame,
    routes: DataFrame,
    wagons: DataFrame,
    cargo: DataFrame,
    maintenance: DataFrame,
    train_fraction: float = 0.8,
) -> DataFrame:
    """Train a delay classifier on earlier trips and score every trip, those still under way included.

    Returns ``trip_id, departure_time, split, delayed, delay_probability,
    predicted_delayed``. Later trips are held out as ``test``; ``delayed`` is
    null while a trip's delay is not known.
    """
    feats = trip_delay_features(trips, routes, wagons, cargo, maintenance)
    feats = _time_split(materialize(feats, run_dir(trips.sparkSession, "trip_delay_model")), "departure_time", train_fraction)
    numeric = ["distance_km", "capacity_tons", "wagon_age_years", "planned_hours", "month", "weekday", "hour",
               "load_share", "no_cargo", "days_since_maintenance"]
    model = _classifier(["route_id", "zone", "wagon_type"], numeric, "delayed").fit(feats.filter("split = 'train' and delayed is not null"))
    scored = model.transform(feats)
    return scored.select(
        "trip_id",
        "departure_time",
        "split",
        F.col("delayed").cast("int").alias("delayed"),
        _positive_probability(scored).alias("delay_probability"),
        F.col("prediction").cast("int").alias("predicted_delayed"),
    )


def _month_index(c: str) -> F.Column:
    """Months since year 0: consecutive calendar months differ by 1."""
    return F.year(c) * 12 + F.month(c) - 1


def maintenance_need_features(
    wagons: DataFrame, trips: DataFrame, cargo: DataFrame, maintenance: DataFrame, horizon_months: int = 3
) -> DataFrame:
    """Monthly snapshots per registered wagon with history features and a look-ahead label.

    For wagon ``w`` and month ``m``: trips, delayed trips and mean load share
    in ``m``; running totals of trips and of preventive and corrective events
    up to ``m``; months since the last event; age and capacity. The label
    ``needs_corrective`` is 1 when a corrective event falls in the next
    ``horizon_months`` months, and null where these reach past the data. Running totals use a window over each wagon's
    months, so a window partition holds at most one row per calendar month.
    """
    t = latest_trips(trips, ["wagon_id", "departure_time", "planned_duration_hrs", "actual_duration_hrs"]).filter(
        F.col("wagon_id").isNotNull()
    )
    t = t.join(trip_load(cargo), "trip_id", "left")
    per_trip_month = t.groupBy("wagon_id", _month_index("departure_time").alias("m")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(delay_hours() > 0).alias("delayed"),
        F.avg(F.col("total_load_tons").cast("double")).alias("avg_load_tons"),
    )
    e = distinct_maintenance(maintenance, ["wagon_id", "maintenance_date", "maintenance_type"]).filter(
        F.col("wagon_id").isNotNull()
    )
    kind = F.lower(trim_space("maintenance_type"))
    per_event_month = e.groupBy("wagon_id", _month_index("maintenance_date").alias("m")).agg(
        F.count_if(kind == "corrective").alias("corrective"),
        F.count_if(kind == "preventive").alias("preventive"),
    )
    months = per_trip_month.join(per_event_month, ["wagon_id", "m"], "full").na.fill(0, ["trips", "delayed", "corrective", "preventive"])
    months = months.join(wagons.select("wagon_id", "capacity_tons", "wagon_age_years"), "wagon_id", "inner")
    upto = Window.partitionBy("wagon_id").orderBy("m").rangeBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("wagon_id").orderBy("m").rangeBetween(1, horizon_months)
    last_event = F.max(F.when((F.col("corrective") + F.col("preventive")) > 0, F.col("m"))).over(upto)
    snap = months.select(
        "wagon_id",
        "m",
        F.col("trips").cast("double").alias("trips"),
        F.col("delayed").cast("double").alias("delayed"),
        F.coalesce(F.try_divide("avg_load_tons", "capacity_tons"), F.lit(0.0)).alias("load_share"),
        F.sum("trips").over(upto).cast("double").alias("trips_to_date"),
        F.sum("corrective").over(upto).cast("double").alias("corrective_to_date"),
        F.sum("preventive").over(upto).cast("double").alias("preventive_to_date"),
        F.coalesce(F.col("m") - last_event, F.lit(120)).cast("double").alias("months_since_event"),
        F.coalesce(F.col("wagon_age_years"), F.lit(0)).cast("double").alias("wagon_age_years"),
        F.coalesce(F.col("capacity_tons"), F.lit(0)).cast("double").alias("capacity_tons"),
        (F.coalesce(F.sum("corrective").over(ahead), F.lit(0)) > 0).cast("double").alias("needs_corrective"),
    )
    # Near the end of the data the look-ahead is incomplete and the label not known yet.
    last = snap.agg(F.max("m").alias("_last"))
    known = F.col("m") <= F.col("_last") - horizon_months
    return snap.crossJoin(F.broadcast(last)).withColumn("needs_corrective", F.when(known, F.col("needs_corrective"))).drop("_last")


def maintenance_need_model(
    wagons: DataFrame,
    trips: DataFrame,
    cargo: DataFrame,
    maintenance: DataFrame,
    horizon_months: int = 3,
    train_fraction: float = 0.8,
) -> DataFrame:
    """Train on earlier monthly snapshots, score all: which wagons need corrective maintenance soon.

    The newest month of each wagon tells which ones need it next. Training
    months whose label looks into the held-out ``test`` months are left out of
    the training and marked ``gap``.
    """
    feats = maintenance_need_features(wagons, trips, cargo, maintenance, horizon_months)
    feats = _time_split(materialize(feats, run_dir(trips.sparkSession, "maintenance_need_model")), "m", train_fraction)
    first_test = feats.filter("split = 'test'").agg(F.min("m").alias("_test"))
    in_gap = (F.col("split") == "train") & (F.col("m") + horizon_months >= F.col("_test"))
    feats = feats.crossJoin(F.broadcast(first_test)).withColumn("split", F.when(in_gap, "gap").otherwise(F.col("split"))).drop("_test")
    numeric = ["trips", "delayed", "load_share", "trips_to_date", "corrective_to_date", "preventive_to_date",
               "months_since_event", "wagon_age_years", "capacity_tons"]
    feats = feats.withColumn("bucket", F.lit("all"))
    model = _classifier(["bucket"], numeric, "needs_corrective").fit(feats.filter("split = 'train' and needs_corrective is not null"))
    scored = model.transform(feats)
    return scored.select(
        "wagon_id",
        (F.floor(F.col("m") / 12)).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "split",
        F.col("needs_corrective").cast("int").alias("needs_corrective"),
        _positive_probability(scored).alias("need_probability"),
    )
