"""One spelling for each label, and ids mended that were typed in another case or with spaces around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import trim_space

#: Columns of each table whose values are labels, and columns that name a row of another table.
LABELS = {
    "wagons": ["wagon_type", "status"],
    "routes": ["zone"],
    "trips": ["trip_status"],
    "cargo": ["cargo_type"],
    "maintenance": ["maintenance_type"],
}
REFERENCES = {"trips": {"wagon_id": "wagons", "route_id": "routes"}, "maintenance": {"wagon_id": "wagons"}}


def _folded(column: str):
    return F.lower(trim_space(column))


def label_repairs(table: DataFrame, column: str) -> DataFrame:
    """``old_value``, ``new_value`` and ``row_count`` of the labels to change.

    Labels that differ in case or surrounding white space alone become the
    trimmed spelling that most of their rows have, of equally frequent ones the
    smallest.
    """
    used = table.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value")).agg(F.count(F.lit(1)).alias("row_count"))
    used = used.withColumns({"spelling": trim_space("old_value"), "label": _folded("old_value")})
    spellings = used.groupBy("label", "spelling").agg(F.sum("row_count").alias("n"))
    chosen = spellings.groupBy("label").agg(F.min(F.struct(-F.col("n"), F.col("spelling").alias("new_value"))).alias("best"))
    repairs = used.join(chosen, "label").select("old_value", F.col("best.new_value").alias("new_value"), "row_count")
    return repairs.filter("old_value != new_value")


def reference_repairs(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``old_value``, ``new_value`` and ``row_count`` of the references to change.

    A value that is no id becomes the only id that it equals apart from case
    and surrounding white space. It stays if there are several, or none.
    """
    known = ids.select(F.col(column).alias("old_value")).distinct()
    used = table.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value")).agg(F.count(F.lit(1)).alias("row_count"))
    stray = used.join(known, "old_value", "left_anti").withColumn("id", _folded("old_value"))
    alone = known.groupBy(_folded("old_value").alias("id")).agg(F.count(F.lit(1)).alias("ids"), F.first("old_value").alias("new_value")).filter("ids = 1")
    return stray.join(alone, "id").select("old_value", "new_value", "row_count")


def table_repairs(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """All repairs of the table ``name``, whose rows are counted once for each key."""
    found = [(column, label_repairs(tables[name], column)) for column in LABELS[name]]
    found += [(column, reference_repairs(tables[name], column, tables[of])) for column, of in REFERENCES.get(name, {}).items()]
    log = None
    for column, repairs in found:
        repairs = repairs.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "old_value", "new_value", "row_count")
        log = repairs if log is None else log.union(repairs)
    return log


def repair(name: str, table: DataFrame, log: DataFrame) -> DataFrame:
    """``table`` with the repairs in ``log`` made.

    The log has one row for each changed value. It is read back from storage, so
    Spark knows its size and sends it to all tasks only if it is small.
    """
    columns = table.columns
    for column in [*LABELS[name], *REFERENCES.get(name, {})]:
        own = log.filter((F.col("table_name") == name) & (F.col("column_name") == column)).select(F.col("old_value").alias(column), "new_value")
        table = table.join(own, column, "left").withColumn(column, F.coalesce("new_value", column)).drop("new_value")
    return table.select(columns)
