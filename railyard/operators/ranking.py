"""Positions and running sums in a sort order without funnelling rows into one task.

A window with an ``ORDER BY`` but no ``PARTITION BY`` (or one whose partition
key has few values, like a column name or a wagon type) makes Spark sort a
whole group in a single task. ``rank_globally`` gives the same 1-based
positions and running sums in a distributed way:

1. range-partition the rows by ``within`` and the sort keys (Spark samples the
   keys to pick balanced bounds, so one large group is split across tasks);
2. checkpoint the rows with the number of their range partition, since they are
   read twice and Spark may choose other bounds for a second shuffle;
3. number rows and accumulate sums inside each (range partition, group);
4. turn the per-(partition, group) counts and sums into offsets and add them
   back. Range partitions hold contiguous key ranges, so there are at most
   ``partitions + groups`` such rows: a small, bounded broadcast as long as the
   number of ``within`` groups is modest.

The order passed in must be total within a group (end with a unique key) so
positions are deterministic and survive task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_globally(
    df: DataFrame,
    order: Sequence[Column],
    running: str | None = None,
    position_col: str = "position",
    running_col: str = "running_total",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``position`` (1-based, in ``order``, restarting per ``within`` group) and a running sum."""
    keys = list(within)
    ranked = df.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local_order = Window.partitionBy("_part", *keys).orderBy(*order)
    local = ranked.withColumn("_local_pos", F.row_number().over(local_order))
    sizes_aggs = [F.count(F.lit(1)).alias("_rows")]
    if running is not None:
        upto_here = local_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_local_sum", F.sum(running).over(upto_here))
        sizes_aggs.append(F.coalesce(F.sum(running), F.lit(0)).alias("_part_sum"))
    sizes = ranked.groupBy("_part", *keys).agg(*sizes_aggs)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_row_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    if running is not None:
        offsets = offsets.withColumn("_sum_offset", F.coalesce(F.sum("_part_sum").over(before), F.lit(0)))
    offsets = offsets.drop("_rows", "_part_sum")
    # Without groups the offsets hold one row per partition, a proven bound, so they
    # are broadcast. With groups they grow with the group count; the join is then left
    # to adaptive execution, which broadcasts them only when they turn out small.
    joined = local.join(offsets if keys else F.broadcast(offsets), ["_part", *keys])
    out = joined.withColumn(position_col, (F.col("_local_pos") + F.col("_row_offset")).cast("long"))
    if running is not None:
        out = out.withColumn(running_col, F.col("_local_sum") + F.col("_sum_offset"))
    return out.drop("_part", "_local_pos", "_local_sum", "_row_offset", "_sum_offset")
