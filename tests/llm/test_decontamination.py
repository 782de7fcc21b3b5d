"""Benchmark passages found by the prefix-filtered join against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from railyard.llm import decontamination
from railyard.llm.decontamination import benchmark_passages, contamination_report, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    result = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for item_id, item in items:
            own = split(item)
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == own[i : i + size]:
                        hit.update(range(j, j + size))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        result.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(result, key=str)


@pytest.fixture()
def corpus():
    rng = random.Random(5)
    vocabulary = ["alpha", "Beta", "gamma", "élan", "d3lta", "of", "the", "zwölf"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, prose(rng.choice([1, 2, 4, 12, 25]) if i > 6 else 25)) for i in range(10)]
    items += [(10, None), (11, " ... "), (3, items[3][1]), (12, "Unique short item")]
    docs = [(i, prose(rng.randint(0, 60))) for i in range(30)]
    docs += [(30, None), (31, ""), (32, "?!"), (33, prose(10) + " " + items[2][1].upper().replace(" ", "--") + " end")]
    docs += [(34, items[1][1]), (34, items[1][1]), (35, "a unique, short ITEM."), (None, items[4][1]), (36, prose(40) + "\n" + " ".join(items[5][1].split()[3:14]))]
    return docs, items


@pytest.mark.parametrize("window", [4, 10])
def test_report_equals_brute_force(spark, documents, corpus, window):
    docs, items = corpus
    frame = documents([(d, t, "web") for d, t in docs])
    report = contamination_report(frame, spark.createDataFrame(items, "item_id bigint, text string"), window)
    assert sorted(map(tuple, report.collect()), key=str) == brute_force(docs, items, window)


def test_benchmark_in_many_parts_gives_the_same_passages(spark, documents, corpus):
    docs, items = corpus
    frame, benchmark = documents([(d, t, "web") for d, t in docs]), spark.createDataFrame(items, "item_id bigint, text string")
    whole = frame.select("doc_id", benchmark_passages(frame, benchmark, 4).alias("p")).collect()
    parts = frame.select("doc_id", benchmark_passages(frame, benchmark, 4, part_bytes=300).alias("p")).collect()
    assert sorted(map(str, parts)) == sorted(map(str, whole))


def test_dropping_keeps_clean_rows_and_clashing_columns(spark, documents, corpus):
    docs, items = corpus
    frame = documents([(d, t, "web") for d, t in docs]).withColumnRenamed("lang", "passages")
    kept = drop_contaminated(frame, spark.createDataFrame(items, "item_id bigint, text string"))
    assert kept.columns == frame.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(r[0]) for r in brute_force(docs, items, 10) if not r[5])


def test_empty_tables(spark, documents):
    no_items = spark.createDataFrame([], "item_id bigint, text string")
    assert contamination_report(documents([]), no_items).count() == 0
    (row,) = contamination_report(documents(["some words"]), no_items).collect()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)


def test_memory_of_a_search_does_not_grow_with_the_batch(spark):
    words = " ".join(f"word{i}" for i in range(3_000))
    windows = decontamination._windows_by_shingle(["1"], [words[:500]], 10)
    search = decontamination._search(windows.take(windows.shingle.argsort()), spark).func
    peaks = []
    for texts in (60, 300):  # 1.6 and 8 MB
        batch = pa.array([words] * texts), pa.nulls(texts)
        search(*batch)
        tracemalloc.start()
        try:
            search(*batch)
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
