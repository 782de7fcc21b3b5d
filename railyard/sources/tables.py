"""Readers for the fleet tables stored as Parquet.

``read_table`` scans one table with its declared schema; Catalyst then pushes
filters and column pruning into the Parquet scan of whatever query uses it.
``load_fleet`` binds all five tables of one folder at once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from railyard.sources.schemas import TABLE_NAMES, schema_of


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan fleet table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class FleetTables:
    """The five raw fleet tables, as lazy DataFrames."""

    wagons: DataFrame
    routes: DataFrame
    trips: DataFrame
    cargo: DataFrame
    maintenance: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}


def load_fleet(spark: SparkSession, data_dir: str) -> FleetTables:
    """Bind the five fleet tables stored in ``data_dir``."""
    return FleetTables(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})
