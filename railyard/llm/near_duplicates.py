"""Link documents whose word shingles overlap, by a grouped prefix join.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a percentage. In any fixed order of all shingles, linked sets
share one among their first few, the prefix. Rare shingles come first, so most
prefixes have no partner at all. The steps:

1. Documents with the same set become one set, and sets with the same size and
   prefix become one group. Only groups are joined.
2. For each shingle in several prefixes, all its groups are compared with one
   hub, the group with fewest prefix shingles of its own. In a large family of
   near copies that is the common original, so the family falls into one
   component without comparing all its pairs.
3. Group pairs that share a prefix shingle but lie in different components are
   filtered by size, by the places of the shared shingle, and by 1024-bit parity
   maps that bound the overlap from above. Members of the pairs that remain are
   compared exactly.

No link between documents of different components is missed, which is what the
components depend on. Sets are built again from the texts for the pairs to be
compared; they are never stored for the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.words import FOLDED, WORD_SLICE, Words, hash_runs, hash_words, mix, row_slices
from railyard.llm.worker_memory import begin, release
from railyard.sources.store import materialize, run_dir

#: A word is frequent from this share of all words on, so there are at most 1 / FREQUENT frequent words.
FREQUENT = 3e-6
#: Bits of a set's parity map, of a brief one for the join, and of a wide one that large sets have as well.
_MAP_BITS, _BRIEF_BITS, _WIDE_BITS, _LARGE_SET = 1024, 256, 16384, 2000
_BROADCAST_KEYS = 2_000_000
_SETS = "key bigint, n bigint, set binary, prefix array<bigint>, map array<bigint>, brief array<bigint>, wide array<bigint>"


class _Levels:
    """How frequent words are: 0 for rare words, else the logarithm of their count."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(words)
        self.words, self.levels = words[order], np.log2(counts[order] + 1).astype(np.uint8)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.uint8)
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, self.levels[place], 0).astype(np.uint8)


def _frequent_words(documents: DataFrame, folder: str) -> _Levels:
    """Count the frequent words of all texts.

    Each task reports the words that are frequent in its own part. That may
    leave out some occurrences, which changes the order of shingles a little
    and no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin("find shingles")
        words, counts, total = np.zeros(0, np.uint64), np.zeros(0), 0
        for batch in batches:
            for low, high in row_slices(batch.column(0)):
                found = hash_words(batch.column(0)[low:high], FOLDED).hashes
                total += len(found)
                own, n = np.unique(found, return_counts=True)
                words, places = np.unique(np.concatenate([words, own]), return_inverse=True)
                counts = np.bincount(places, np.concatenate([counts, n]), len(words))
                kept = counts >= FREQUENT * total
                words, counts = words[kept], counts[kept]
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts.astype(np.int64)})
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total], pa.int64())], ["word", "n"])  # all words

    counted = documents.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = materialize(counted, f"{folder}/words")
    total = counted.filter("word is null").agg(F.sum("n")).first()[0] or 0
    rows = counted.filter(F.col("word").isNotNull() & (F.col("n") >= total * FREQUENT)).toArrow()
    return _Levels(rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy())


def _shingle_sets(words: Words, size: int, levels: _Levels) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, rarest first.

    A shingle is a number: above, the level of its least frequent word, which
    bounds how frequent it is itself; below, 56 bits of its hash.
    """
    level = levels.of(words.hashes)
    runs = hash_runs(words.hashes, size)
    least = np.minimum.reduce([level[i : i + len(runs)] for i in range(size)]) if len(runs) else level[:0]
    shingles = least.astype(np.uint64) << np.uint64(56) | runs >> np.uint64(8)
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if last - first >= size:
            yield np.unique(shingles[first : last - size + 1])
        elif last > first:
            yield hash_runs(words.hashes[first:last], last - first) >> np.uint64(8)
        else:
            yield np.zeros(0, np.uint64)


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that depend on the shingles, not on their order."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes()


def _parity_map(shingles: np.ndarray, bits: int) -> np.ndarray:
    """One bit for each remainder modulo ``bits``: whether an odd number of shingles has it.

    Where the maps of two sets differ, so do the sets: in one shingle at least for each bit.
    """
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _describe_sets(size: int, percent: int, levels: _Levels) -> Callable:
    """For each text: the size of its set, its identity, its prefix and its parity map."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin("find shingles")
        for batch in batches:
            for low, high in row_slices(batch["text"], WORD_SLICE):
                rows = {"n": [], "set": [], "prefix": [], "map": [], "brief": [], "wide": []}
                for shingles in _shingle_sets(hash_words(batch["text"][low:high], FOLDED), size, levels):
                    n = len(shingles)
                    rows["n"].append(n)
                    rows["set"].append(_set_id(shingles))
                    rows["prefix"].append(shingles[: n + -percent * n // 100 + 1].view(np.int64) if n else [])
                    rows["map"].append(_parity_map(shingles, _MAP_BITS))
                    rows["brief"].append(_parity_map(shingles, _BRIEF_BITS))
                    rows["wide"].append(_parity_map(shingles, _WIDE_BITS) if n >= _LARGE_SET else None)
                types = {"n": pa.int64(), "set": pa.binary()} | dict.fromkeys(["prefix", "map", "brief", "wide"], pa.list_(pa.int64()))
                columns = {name: pa.array(rows[name], kind) for name, kind in types.items()}
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"][low:high], "key": batch["key"][low:high]} | columns)
            release()

    return describe


def _similar(a: Column, b: Column, common: Column, percent: int) -> Column:
    """Whether sets of ``a`` and ``b`` shingles with at most, or exactly, ``common`` in both are linked."""
    return common * 100 >= (a + b - common) * percent


def _difference(a: Column, b: Column) -> Column:
    """The bits in which two parity maps differ; 0 if one is missing."""
    bits = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.coalesce(F.aggregate(bits, F.lit(0), lambda total, n: total + n), F.lit(0))


def _fetch_sets(documents: DataFrame, sets: DataFrame, size: int, levels: _Levels) -> DataFrame:
    """The shingles of ``sets`` (set, key), built again from one text each."""
    keys = sets.select("key").distinct()
    if keys.count() <= _BROADCAST_KEYS:
        keys = F.broadcast(keys)
    texts = documents.select(F.xxhash64("text").alias("key"), "text").join(keys, "key").groupBy("key").agg(F.first("text").alias("text"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin("find shingles")
        for batch in batches:
            for low, high in row_slices(batch["text"], WORD_SLICE):
                found = list(_shingle_sets(hash_words(batch["text"][low:high], FOLDED), size, levels))
                columns = [pa.array([_set_id(s) for s in found], pa.binary()), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["set", "shingles"])
        release()

    return texts.mapInArrow(build, "set binary, shingles array<bigint>")


def _linked(pairs: DataFrame, sets: DataFrame, documents: DataFrame, folder: str, size: int, percent: int, levels: _Levels) -> DataFrame:
    """Those of the set pairs (a, b) that are linked."""
    brief = sets.select("set", "key", "n", "map", "wide")
    sides = [brief.select(*(F.col(c).alias(f"{c}_{side}") for c in brief.columns)) for side in "ab"]
    differ = F.greatest(_difference(F.col("map_a"), F.col("map_b")), _difference(F.col("wide_a"), F.col("wide_b")))
    common = F.least("n_a", "n_b", F.floor((F.col("n_a") + F.col("n_b") - differ) / 2))
    likely = (
        pairs.join(sides[0], F.col("a") == F.col("set_a")).join(sides[1], F.col("b") == F.col("set_b"))
        .filter(_similar(F.col("n_a"), F.col("n_b"), common, percent))
        .select("a", "b", "key_a", "key_b")
    )
    likely = materialize(likely, f"{folder}/likely")
    needed = likely.select(F.col("a").alias("set"), F.col("key_a").alias("key")).union(likely.select("b", "key_b"))
    shingles = materialize(_fetch_sets(documents, needed, size, levels), f"{folder}/shingles").dropDuplicates(["set"])
    first, second = (shingles.select(F.col("set").alias(side), F.col("shingles").alias(f"in_{side}")) for side in "ab")
    common = F.size(F.array_intersect("in_a", "in_b"))
    compared = likely.select("a", "b").join(first, "a").join(second, "b")
    return compared.filter(_similar(F.size("in_a"), F.size("in_b"), common, percent)).select("a", "b")


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Components of a graph with edges (a, b): each ``node`` and the smallest node it reaches, ``root``.

    Every round points each node's neighbours at the smallest node near it, in
    both directions in turn, so long chains shrink to stars in a number of
    rounds that grows with the logarithm of their length. Each round's edges are
    stored below ``folder``.
    """

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    edges, before, rounds = materialize(edges, f"{folder}/0"), None, 0
    while (now := state(edges)) != before:
        before, rounds = now, rounds + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
        large = both.join(least, F.col("a") == F.col("of")).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.filter("m < of").select("of", "m")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "of")
        small = large.join(least, F.col("a") == F.col("of")).filter("b != m").select("b", "m").union(least.select("of", "m"))
        edges = materialize(small.toDF("a", "b").distinct(), f"{folder}/{rounds}")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _hub_pairs(postings: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Every set with the leading set of the hub of each shared prefix shingle, and of its own group.

    The hub is the group that has fewest prefix shingles to itself.
    """
    alone = groups.select("group", "leader", F.size("prefix").alias("length")).join(postings.groupBy("group").agg(F.count("*").alias("uses")), "group")
    placed = postings.select("shingle", "group").join(alone.select("group", "leader", (F.col("length") - F.col("uses")).alias("own")), "group")
    hubs = placed.groupBy("shingle").agg(F.min(F.struct("own", "leader")).alias("hub"))
    pairs = postings.select("shingle", "group").join(hubs, "shingle").select("group", F.col("hub.leader").alias("b")).union(groups.select("group", "leader"))
    return pairs.distinct().join(sets.select("group", F.col("set").alias("a")), "group").filter("a != b").select("a", "b").distinct()


def _open_pairs(postings: DataFrame, groups: DataFrame, sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components whose groups share a prefix shingle and may be similar enough.

    Groups of one set have its brief parity map, which rules out most pairs within the join.
    """
    placed = sets.join(roots, F.col("set") == F.col("node"), "left").select("group", "set", F.coalesce("root", "set").alias("root"))
    spread = placed.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    labelled = postings.join(spread, "group")
    unsettled = labelled.groupBy("shingle").agg(F.min("low").alias("least"), F.max("high").alias("most")).filter("least != most").select("shingle")
    labelled = labelled.join(unsettled, "shingle").join(groups.select("group", "brief"), "group")
    x, y = labelled.alias("x"), labelled.alias("y")
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))  # at most so many shingles in common
    differ = sum((F.bit_count(F.col("x.brief")[i].bitwiseXOR(F.col("y.brief")[i])) for i in range(_BRIEF_BITS // 64)), F.lit(0))
    left = F.least(left, F.floor((F.col("x.n") + F.col("y.n") - F.coalesce(differ, F.lit(0))) / 2))
    together = (F.col("x.low") == F.col("x.high")) & (F.col("y.low") == F.col("y.high")) & (F.col("x.low") == F.col("y.low"))
    matches = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.group") < F.col("y.group"))
    group_pairs = (
        x.join(y, matches & ~together & _similar(F.col("x.n"), F.col("y.n"), left, percent))
        .select(F.col("x.group").alias("g"), F.col("y.group").alias("h")).distinct()
        .union(spread.filter("low != high").select("group", "group"))
    )
    a, b = (placed.select(F.col("group").alias(g), F.col("set").alias(s), F.col("root").alias(f"root_{s}")) for g, s in (("g", "a"), ("h", "b")))
    return group_pairs.join(a, "g").join(b, "h").filter("root_a != root_b and a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _components(documents: DataFrame, percent: int, size: int, folder: str) -> DataFrame:
    """Per document: ``doc_id``, the hash of its text ``key``, its shingles ``n``, and ``root``, which linked documents share."""
    levels = _frequent_words(documents, folder)
    described = documents.select("doc_id", F.xxhash64("text").alias("key"), "text").mapInArrow(_describe_sets(size, percent, levels), f"doc_id bigint, {_SETS}")
    features = materialize(described, f"{folder}/documents")
    grouped = features.filter("n > 0").withColumn("group", F.xxhash64("n", "prefix"))
    sets = materialize(grouped.groupBy("set").agg(*(F.first(c).alias(c) for c in ("key", "n", "group", "map", "brief", "wide"))), f"{folder}/sets")
    only_map = F.when(F.min("set") == F.max("set"), F.first("brief")).alias("brief")
    groups = materialize(grouped.groupBy("group", "n", "prefix").agg(F.min("set").alias("leader"), only_map), f"{folder}/groups")
    postings = groups.select("group", F.col("n").cast("int"), F.posexplode("prefix").alias("place", "shingle"))
    shared = postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    postings = materialize(postings.join(shared, "shingle"), f"{folder}/postings")

    near_hubs = _linked(_hub_pairs(postings, groups, sets), sets, documents, f"{folder}/hubs", size, percent, levels)
    links = materialize(near_hubs, f"{folder}/hubs/links")
    rest = _open_pairs(postings, groups, sets, connected(links, f"{folder}/hubs/components"), percent)
    links = links.union(_linked(rest, sets, documents, f"{folder}/rest", size, percent, levels))

    roots = connected(links, f"{folder}/components")
    return features.join(roots, F.col("set") == F.col("node"), "left").select("doc_id", "key", "n", F.coalesce("root", "set").alias("root"))


def link_near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Texts are compared by their distinct runs of ``size`` words, words being
    what ASCII white space separates, with A-Z as a-z; a shorter text is one
    run as a whole. Documents link from a Jaccard similarity of ``percent`` up.
    A text without words links with nothing and is a component of its own, and
    repeated rows of it each are. Documents without id are linked like others;
    where none in a component has an id, ``component_id`` is null. Other
    columns are not read.

    The result has the components, not the links within them: documents already
    joined through others are not compared, so links cannot be counted from it.
    """
    named = _components(documents, percent, size, run_dir(documents.sparkSession, "near_duplicates"))
    smallest = named.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")).withColumnRenamed("root", "of")
    return named.join(smallest, (F.col("root") == F.col("of")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """One row of each component, all columns unchanged: the one with the smallest doc_id.

    Where documents share that id, one of their texts stays, and of rows with
    the same id and text one. A document without id stays only if none in its
    component has one. Texts without words all stay.
    """
    folder = run_dir(documents.sparkSession, "near_duplicates")
    rows = _components(documents, percent, size, folder).filter("n > 0").groupBy("root", "doc_id", "key").agg(F.count("*").alias("copies"))
    first = rows.groupBy(F.col("root").alias("of")).agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.key"))
    judged = rows.join(first, F.col("root") == F.col("of")).select("doc_id", "key", "copies", stays.alias("stays"))
    taken_out = materialize(judged.filter("not stays or copies > 1"), f"{folder}/taken_out")

    def same(other: DataFrame) -> Column:
        return documents["doc_id"].eqNullSafe(other["doc_id"]) & (F.xxhash64(documents["text"]) == other["key"])

    kept = documents.join(taken_out, same(taken_out), "left_anti")
    repeated = taken_out.filter("stays")
    if repeated.isEmpty():
        return kept
    return kept.union(documents.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
