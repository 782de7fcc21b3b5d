"""Tables stored as folders, ranks over many partitions, exact text exchange and exact ties."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from railyard.operators.health import exact_mean_of_ratios, mean_of_ratios
from railyard.operators.models import maintenance_need_features
from railyard.operators.ranking import rank_globally
from railyard.plans import analyses, streams
from railyard.sources.csv import read_csv, write_csv
from railyard.sources.tables import load_fleet, read_table


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    for name in ("trips", "routes", "wagons", "maintenance"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    streamed = streams.trip_latest_state_stream(spark, str(tmp_path))
    assert streamed.count() == read_table(spark, sf0001, "trips").select("trip_id").distinct().count()


def test_ranks_are_complete_with_columns_that_are_no_keys(spark):
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("key"), "id", F.lit("other").alias("unused"))
    ranked = rank_globally(rows, [F.col("key")])
    found = ranked.agg(F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(found) == (2_000_000, 1, 2_000_000)


def test_csv_keeps_texts_that_look_like_null(spark, tmp_path):
    # texts made up for the test
    rows = [("\\N",), ("\\",), ("\\\\N",), (None,), ("",), (" a,\"b\"\n",), ("N\\",)]
    frame = spark.createDataFrame(rows, "t string").withColumn("i", F.lit(1))
    write_csv(frame, str(tmp_path / "csv"))
    loaded = read_csv(spark, str(tmp_path / "csv"), frame.schema)
    assert sorted(loaded.collect(), key=str) == sorted(frame.collect(), key=str)


def test_mean_of_means_rounds_ties_away_from_zero(spark):
    rows = spark.createDataFrame([(1, 3), (203, 300)], "n bigint, d bigint")
    total, count = exact_mean_of_ratios("n", "d")
    (row,) = rows.agg(total.alias("s"), count.alias("c")).select(mean_of_ratios("s", "c").alias("m")).collect()
    assert Decimal(str(row.m)) == Decimal("0.51")


def test_maintenance_features_reach_the_newest_month_and_bear_zero_capacity(spark, sf0001):
    t = load_fleet(spark, sf0001)
    snapshots = maintenance_need_features(t.wagons.withColumn("capacity_tons", F.lit(0)), t.trips, t.cargo, t.maintenance)
    newest = snapshots.groupBy("m").agg(F.count("needs_corrective").alias("known")).orderBy(F.desc("m")).first()
    assert newest.m == 2025 * 12 + 11 and newest.known == 0


def test_every_trip_is_scored(spark, sf0001):
    scored = analyses.trip_delay_model(spark, sf0001)
    assert scored.count() == read_table(spark, sf0001, "trips").select("trip_id").distinct().count()
    assert scored.filter("delayed is null and delay_probability is not null").count() > 0


def test_trip_scores_read_stored_features_and_not_the_trip_log_again(spark, sf0001):
    assert not [path for path in analyses.trip_delay_model(spark, sf0001).inputFiles() if sf0001 in path]


def test_maintenance_scores_read_stored_features_and_not_the_trip_log_again(spark, sf0001):
    assert not [path for path in analyses.maintenance_need_model(spark, sf0001).inputFiles() if sf0001 in path]
