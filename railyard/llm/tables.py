"""Readers for the corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one corpus table; columns that a query does not use are not read."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
