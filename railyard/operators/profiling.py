"""Distributed profiles of any table: shape, columns, numeric summaries, values, duplicates.

These replace single-machine notebook inspections (``head``, ``shape``,
``info``, ``describe``, ``value_counts``, ``duplicated``) with operators that
return tables and run on data of any size. Multi-table variants take a
mapping of table name to DataFrame and stack one block of rows per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.operators.ranking import rank_globally

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
QUARTILES = (0.25, 0.5, 0.75)

# Approximate quantiles are off by at most one in so many rows.
_SKETCH_ACCURACY = 10_000


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table, copies and NULLs included: ``table_name, row_count``."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
         for name, df in tables.items()]
    )


def table_shape(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column counts of each table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
            )
            for name, df in tables.items()
        ]
    )


def _unpivot_one_row(row: DataFrame, entries: Sequence[Column]) -> DataFrame:
    return row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, non-NULL count and position of every column of every table (one scan per table)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(df.schema.fields)])
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("non_null_count"),
                F.lit(i + 1).alias("ordinal"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(_unpivot_one_row(counts, entries))
    return _union(parts)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, decimal and floating columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _long_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All non-NULL numeric values as ``table_name, column_name, value`` (double)."""
    parts = []
    for name, df in tables.items():
        cols = numeric_columns(df)
        if not cols:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        parts.append(
            df.select(F.explode(pairs).alias("_p"))
            .select(F.lit(name).alias("table_name"), "_p.column_name", "_p.value")
            .filter(F.col("value").isNotNull())
        )
    return _union(parts)


def _moments(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        cols = numeric_columns(df)
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c).cast("double")
            aggs += [
                F.count(v).alias(f"n{i}"),
                F.avg(v).alias(f"mean{i}"),
                F.stddev_samp(v).alias(f"std{i}"),
                F.min(v).alias(f"min{i}"),
                F.max(v).alias(f"max{i}"),
            ]
        row = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
        parts.append(_unpivot_one_row(row, entries))
    return _union(parts)


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Quantiles with linear interpolation between closest ranks, per group of ``keys``.

    Works on any number of rows without sorting or shuffling them all. Approximate
    quantiles just below and above each wanted one cut the values of a group into
    slices, whose rows are counted. Only slices that hold a wanted rank (two ranks
    per quantile) are then counted per distinct value and ranked by a
    range-partitioned sort (``rank_globally``). The slices decide how much is
    sorted, never the result. The groups must be few, such as the columns of
    tables. Returns ``keys`` plus ``q0, q1, ...``.
    """
    v = F.col(value)
    near = [min(max(q + side * 2 / _SKETCH_ACCURACY, 0.0), 1.0) for q in probs for side in (-1, 1)]
    # One row per group; it is read twice, as are the wanted ranks below.
    cuts = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(v, near, _SKETCH_ACCURACY).alias("_cuts")
    ).checkpoint()
    # A cut is a slice of its own, so that a very common value brings no others along. NULLs come first.
    passed = [(v > F.col("_cuts")[i]).cast("int") + (v >= F.col("_cuts")[i]).cast("int") for i in range(len(near))]
    sliced = values.join(F.broadcast(cuts), list(keys)).withColumn("_slice", F.coalesce(reduce(Column.__add__, passed), F.lit(-1)))
    sizes = sliced.groupBy(*keys, "_n", "_slice").agg(F.count(F.lit(1)).alias("_size"))
    upto = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_slice"))
    ranks = []
    for i, q in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(q)
        for side, rank in (("lo", F.floor(h) + 1), ("hi", F.ceil(h) + 1)):
            ranks.append(F.struct(F.lit(i).alias("_q"), F.lit(side).alias("_side"), (h - F.floor(h)).alias("_frac"), rank.cast("long").alias("_rank")))
    requests = (
        sizes.withColumn("_before", upto - F.col("_size"))
        .select(*keys, "_slice", "_size", "_before", F.inline(F.array(*ranks)))
        .withColumn("_rank", F.col("_rank") - F.col("_before"))
        .filter((F.col("_rank") > 0) & (F.col("_rank") <= F.col("_size")))
        .select(*keys, "_slice", "_q", "_side", "_frac", "_rank")
        .checkpoint()
    )
    # Two requests per quantile and group are few rows, and they go to the values:
    # a shuffle by group would bring all values of a column to one task.
    in_slice = [*keys, "_slice"]
    wanted = sliced.join(F.broadcast(requests.select(*in_slice)), in_slice, "left_semi")
    hist = wanted.groupBy(*in_slice, value).agg(F.count(F.lit(1)).alias("_k"))
    ranked = rank_globally(hist, [v], running="_k", running_col="_last", within=in_slice)
    hit = ranked.join(F.broadcast(requests), in_slice).filter(
        (F.col("_rank") > F.col("_last") - F.col("_k")) & (F.col("_rank") <= F.col("_last"))
    )
    picked = hit.groupBy(*keys, "_q").agg(
        F.first("_frac").alias("_frac"),
        F.max(F.when(F.col("_side") == "lo", F.col(value))).alias("_vlo"),
        F.max(F.when(F.col("_side") == "hi", F.col(value))).alias("_vhi"),
    )
    interp = picked.withColumn("_qv", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo")))
    return interp.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_qv"))).alias(f"q{i}") for i in range(len(probs))]
    )


def numeric_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of numeric columns."""
    moments = _moments(tables)
    q = exact_quantiles(_long_values(tables), ["table_name", "column_name"], "value", QUARTILES)
    j = moments.join(q, ["table_name", "column_name"], "left")
    return j.select(
        "table_name", "column_name", "count", "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max",
    )


def approx_numeric_summary(tables: Mapping[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """``numeric_summary`` with quartiles from mergeable quantile sketches (rank error <= count/accuracy)."""
    parts = []
    for name, df in tables.items():
        cols = numeric_columns(df)
        if not cols:
            continue
        aggs = [F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(f"q{i}") for i, c in enumerate(cols)]
        row = df.agg(*aggs)
        entries = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"q{i}")[0].alias("p25"),
                F.col(f"q{i}")[1].alias("p50"),
                F.col(f"q{i}")[2].alias("p75"),
            )
            for i, c in enumerate(cols)
        ]
        parts.append(_unpivot_one_row(row, entries))
    q = _union(parts)
    j = _moments(tables).join(q, ["table_name", "column_name"], "left")
    return j.select("table_name", "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def value_counts(columns: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Frequency of each non-NULL value of each ``(table_name, column_name, df)``, values as stored."""
    parts = [
        df.filter(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", "count")
        for table, col, df in columns
    ]
    return _union(parts)


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def flag_duplicates(df: DataFrame) -> DataFrame:
    """Add ``is_duplicate``: every copy of an identical row but one is flagged; nothing is removed.

    Each row gets a stable tag (its position in the scan); the smallest tag per
    set of identical rows is found with a hash aggregate, which combines copies
    map-side, and is joined back on the whole row. A set holding a large
    share of all rows is split by adaptive skew-join handling instead of
    being sorted in one task.
    """
    cols = df.columns
    tagged = df.withColumn("_tag", F.monotonically_increasing_id())
    renamed = [(c, f"_k{i}") for i, c in enumerate(cols)]
    keep = tagged.groupBy(*cols).agg(F.min("_tag").alias("_keep")).select(
        *[F.col(c).alias(k) for c, k in renamed], "_keep"
    )
    j = tagged.join(keep, _null_safe_on(tagged, keep, renamed), "inner")
    return j.select(*cols, (F.col("_tag") != F.col("_keep")).alias("is_duplicate"))


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order (a per-task top-n, then a merge)."""
    return df.orderBy(*order_by).limit(n)


def data_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: exact repeats, NULL keys, repeated keys and conflicting keys of the first column."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = variants.groupBy(key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
        k = F.col(key).isNotNull()
        summary = per_key.agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_variants").alias("distinct_row_count"),
            F.coalesce(F.sum(F.when(~k, F.col("_rows"))), F.lit(0)).alias("null_keys"),
            F.count_if(k & (F.col("_rows") > 1)).alias("repeated_keys"),
            F.count_if(k & (F.col("_variants") > 1)).alias("conflicting_keys"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                F.coalesce(F.col("distinct_row_count"), F.lit(0)).cast("long").alias("distinct_row_count"),
                (F.coalesce(F.col("row_count"), F.lit(0)) - F.coalesce(F.col("distinct_row_count"), F.lit(0)))
                .cast("long")
                .alias("duplicate_rows"),
                F.lit(key).alias("key_column"),
                F.col("null_keys").cast("long"),
                F.col("repeated_keys").cast("long"),
                F.col("conflicting_keys").cast("long"),
            )
        )
    return _union(parts)
