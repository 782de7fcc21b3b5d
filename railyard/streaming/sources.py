"""Streaming readers for the landing folders of the trip and maintenance logs.

The pattern is part of the path, so it matches single files as well as tables
stored as folders of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.sources.schemas import MAINTENANCE, TRIPS


def trip_stream(
    spark: SparkSession, folder: str, pattern: str = "trips*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Trip records as a stream: every Parquet file or table named like ``pattern`` in ``folder``."""
    reader = spark.readStream.schema(TRIPS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def maintenance_stream(
    spark: SparkSession, folder: str, pattern: str = "maintenance*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Maintenance events as a stream of Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(MAINTENANCE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")
