"""Judge URLs by rules for hosts and path beginnings, looked up in a sorted digest array.

The rules become three flat files: the sorted 64-bit xxhash keys of the rules,
where each rule's text ends, and the texts themselves. Spark sorts the rules and
ships the files to the executors, where each Python worker maps them into
memory; workers of one machine share the pages, and a list of any length costs
them only what is looked at. A URL is looked up by every parent of its host
with every path beginning that is as long as some rule's, all at once by binary
search, and the stored text is compared before a match counts.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTS = ("keys", "ends", "texts")
_SEED = 42  # that of Spark's xxhash64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class RuleIndex:
    """Name of the shipped files, the lengths that the rules' paths have, and the most labels of a rule's host."""

    name: str
    path_lengths: tuple[int, ...]
    most_labels: int


def build_index(spark: SparkSession, rules: DataFrame, folder: str) -> RuleIndex:
    """Write the index of ``rules`` (rule, verdict) below ``folder``, on shared storage, and ship it to the executors.

    A rule is a host, with all its subdomains, followed by a path beginning,
    as in ``example.com/en/``. ``verdict`` is allow or block; for a rule with
    both, block wins. The sorted rules pass through the driver one partition at
    a time on their way into the files. Null rules are left out.
    """
    rule = F.col("rule")
    distinct = rules.filter(rule.isNotNull()).groupBy("rule").agg(F.max("verdict").alias("verdict"))
    path_length = F.length(rule) - F.length(F.substring_index(rule, "/", 1))
    lengths = distinct.select(path_length.alias("n")).distinct().toLocalIterator()  # no more than the longest path has letters
    labels = distinct.agg(F.max(F.size(F.split(F.substring_index(rule, "/", 1), r"\.")))).first()[0] or 0
    index = RuleIndex(f"url-rules-{uuid.uuid4().hex}", tuple(sorted((row.n for row in lengths), reverse=True)), labels)
    jvm = spark.sparkContext._jvm
    paths = {part: f"{folder.rstrip('/')}/{index.name}.{part}" for part in _PARTS}
    outputs = {}
    for part, path in paths.items():
        target = jvm.org.apache.hadoop.fs.Path(path)
        outputs[part] = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    end = 0
    # keys sort as unsigned numbers, as numpy reads them
    keyed = distinct.select(F.xxhash64("rule").alias("key"), "rule", "verdict").orderBy(F.col("key") < 0, "key", "rule")
    for key, text, verdict in keyed.toLocalIterator():
        stored = f"{text} {verdict}".encode()
        end += len(stored)
        outputs["keys"].write(key.to_bytes(8, "little", signed=True))
        outputs["ends"].write(end.to_bytes(8, "little"))
        outputs["texts"].write(stored)
    for part, path in paths.items():
        outputs[part].close()
        spark.sparkContext.addFile(path)
    return index


@cache
def _open(name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    types = dict(zip(_PARTS, (np.uint64, np.uint64, np.uint8), strict=True))
    paths = {part: SparkFiles.get(f"{name}.{part}") for part in _PARTS}
    return tuple(np.memmap(paths[p], types[p], "r") if os.path.getsize(paths[p]) else np.zeros(0, types[p]) for p in _PARTS)


def _look_up(index: RuleIndex, asked: list[str]) -> list[str | None]:
    """The stored ``rule verdict`` text for each rule asked for, None where there is none."""
    keys, ends, texts = _open(index.name)
    digests = np.array([xxhash.xxh64_intdigest(rule, _SEED) for rule in asked], np.uint64)
    places, found = np.searchsorted(keys, digests), [None] * len(asked)
    inside = np.flatnonzero(places < len(keys))
    for i in inside[keys[places[inside]] == digests[inside]].tolist():
        place = int(places[i])
        while place < len(keys) and keys[place] == digests[i]:
            stored = texts[int(ends[place - 1]) if place else 0 : int(ends[place])].tobytes().decode()
            if stored.rpartition(" ")[0] == asked[i]:
                found[i] = stored
                break
            place += 1
    return found


def _candidates(index: RuleIndex, host: str, path: str) -> list[str]:
    """All rules that would fit, longest first; of two as long, the one with the longer host.

    No rule's host has more labels than ``most_labels``, so longer ones are not asked for.
    """
    labels = host.rsplit(".", index.most_labels)[-index.most_labels :] if index.most_labels else []
    parents = [".".join(labels[i:]) for i in range(len(labels))]
    fitting = [(parent, path[:n]) for parent in parents for n in index.path_lengths if n <= len(path)]
    return [parent + start for parent, start in sorted(fitting, key=lambda x: (-len(x[0]) - len(x[1]), -len(x[0])))]


def matching_rule(index: RuleIndex, host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; both null where none does."""

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        asked = [_candidates(index, h, p) if h else [] for h, p in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)]
        answers = iter(_look_up(index, [rule for own in asked for rule in own]))
        best = [next((a for a in [next(answers) for _ in own] if a), None) for own in asked]
        rules, verdicts = zip(*[b.rpartition(" ")[::2] if b else (None, None) for b in best], strict=True) if best else ((), ())
        return pa.StructArray.from_arrays([pa.array(rules, pa.string()), pa.array(verdicts, pa.string())], ["rule", "verdict"])

    return match(host, path)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, folder: str) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, the longest ``rule`` that fits, and the ``verdict``.

    Pages that no rule names are allowed, and so are null URLs and those
    without ``://``, whose host and path are empty. Repeated pages are judged
    alike; other columns are not read. ``folder`` takes the index files.
    """
    index = build_index(pages.sparkSession, rules, folder)
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    matched = judged.withColumn("match", matching_rule(index, F.col("host"), F.col("path")))
    return matched.select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", F.lit("allow")).alias("verdict"))
