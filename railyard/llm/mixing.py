"""Mix the sources of a corpus to target weights.

The mix has as many words as the corpus. Each source gets a share by weight,
but never more than ``most_copies`` times what it has; what it cannot fill is
shared by weight among the others.

Documents are chosen by systematic sampling: the expected copies of a source's
documents are summed up in a fixed order, one random offset is added, and a
document is taken once for each integer that its step of the sum crosses.
Within blocks the order is by size, so short and long documents are taken in
proportion and the words taken come close to the target. Blocks hold a bounded
number of documents: a source may be a third of the corpus, yet no task has to
number all of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_DOCUMENTS = 50_000


def count_words(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def cyclic_weights(documents: DataFrame, cycle: int = 3) -> DataFrame:
    """``source`` and ``weight``: sources in code point order, null last, weigh 1 to ``cycle`` again and again."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    return documents.select("source").distinct().withColumn("weight", (F.row_number().over(in_order) - 1) % cycle + 1)


def share_by_weight(sizes: DataFrame, most_copies: int) -> DataFrame:
    """``sizes`` (source, size, weight) with each source's ``target``.

    A source's level is its limit for each unit of weight. With sources by
    rising level, ``fill`` is the level that the rest would share if all before
    were full. It rises as long as those are indeed full and falls from then
    on, so its maximum is the level at which all words are given.
    """
    everything = Window.partitionBy()  # one row for each source
    before = Window.orderBy("level", F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("size") * F.lit(most_copies)
    words_left = F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("level", limit / F.col("weight"))
        .withColumn("fill", words_left / weight_left)
        .withColumn("fill", F.max("fill").over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.col("fill")))
        .select("source", "size", "target")
    )


def _offset(source: Column, seed: int) -> Column:
    """A number from 0 to below 1 that depends on the source and the seed alone."""
    return F.pmod(F.xxhash64(F.coalesce(source, F.lit("")), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))


def mix_sources(documents: DataFrame, weights: DataFrame, most_copies: int = 3, seed: int = 1) -> DataFrame:
    """``documents`` with the column ``mix``: how often the mix takes each, and from what.

    ``mix`` has ``size``, the document's words; ``source_size`` and ``target``,
    what its source has and should give; and ``copies``, from 0 to
    ``most_copies``. ``weights`` has one positive ``weight`` for each
    ``source``, null included; a source without weight gives nothing. Documents
    without words take part as the others do, and add nothing. Rows that differ
    in no column but unread ones may swap their copies; otherwise a repeated
    run gives the same mix. A column already called ``mix`` is replaced.
    """
    n = documents.count()
    order = F.xxhash64("doc_id", "text")
    sized = F.struct(
        count_words(F.col("text")).alias("size"), order.alias("order"), F.pmod(order, F.lit(n // _BLOCK_DOCUMENTS + 1)).alias("block")
    )
    blocks = (
        documents.select("source", sized.alias("mix")).groupBy("source", F.col("mix.block").alias("block"))
        .agg(F.count("*").alias("n"), F.sum("mix.size").alias("size"))
    )
    sizes = blocks.groupBy("source").agg(F.sum("size").alias("size"))
    weighted = sizes.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    targets = share_by_weight(weighted, most_copies).select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each block
    plan = (
        blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select(F.struct(F.col("source").alias("of"), "block", "before", "source_size", "target").alias("plan"))
    )
    within = Window.partitionBy("source", "mix.block").orderBy("mix.size", "doc_id", "mix.order")
    numbered = documents.withColumn("mix", sized).withColumn("mix", F.col("mix").withField("place", F.row_number().over(within)))
    planned = numbered.join(plan, F.col("source").eqNullSafe(F.col("plan.of")) & (F.col("mix.block") == F.col("plan.block")), "left")
    expected = F.coalesce(F.try_divide("plan.target", "plan.source_size"), F.lit(0.0))
    upto = (F.coalesce("plan.before", F.lit(0)) + F.col("mix.place")) * expected + _offset(F.col("source"), seed)
    crossed = F.floor(upto) - F.floor(upto - expected)
    return planned.withColumn(
        "mix",
        F.struct(
            F.col("mix.size").alias("size"),
            F.coalesce("plan.source_size", F.lit(0)).cast("bigint").alias("source_size"),
            F.coalesce("plan.target", F.lit(0.0)).alias("target"),
            F.least(crossed, F.ceil(expected)).cast("int").alias("copies"),
        ),
    ).drop("plan")


def mixture_report(documents: DataFrame) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    mixed = mix_sources(documents.select("doc_id", "text", "source"), cyclic_weights(documents))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def take_mixture(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    mixed = mix_sources(documents, cyclic_weights(documents)).filter("mix.copies > 0")
    return mixed.withColumn("mix", F.explode(F.sequence(F.lit(1), "mix.copies"))).select(documents.columns)
