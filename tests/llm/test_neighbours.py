"""Approximate neighbours against brute force."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest

from railyard.llm.neighbours import fit_partitions, nearest_neighbours
from railyard.llm.tables import read_corpus_table

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, every, k=10):
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows], np.float32).astype(float)
    result = {}
    for i in np.flatnonzero(ids % every == 0):
        score = np.sqrt(((matrix - matrix[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, score)) if ids[j] != ids[i]][:k]
        result[int(ids[i])] = [(int(ids[j]), score[j]) for j in order]
    return result


def grouped(result):
    found = {}
    for row in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        own = found.setdefault(row.query_id, [])
        assert row.rank == len(own) + 1
        own.append((row.vec_id, row.score))
    return found


def test_few_rows_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)] + [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(60, 200)]
    odd = [(200, None), (300, [0.0] * 4), (400, [1.0, None, 1.0, 1.0]), (500, [1.0, float("nan"), 1.0, 1.0]), (600, [float("inf")] * 4), (700, [1.0]), (800, []), (None, [1.0] * 4)]
    frame = spark.createDataFrame([(*r, 0) for r in [*rows, *odd, rows[3]]], SCHEMA)
    found, expected = grouped(nearest_neighbours(frame, every=20)), brute_force(rows, 20)
    assert found.keys() == expected.keys()
    for query, own in expected.items():
        assert [v for v, _ in found[query]] == [v for v, _ in own]
        assert [s for _, s in found[query]] == pytest.approx([s for _, s in own], abs=1e-12)


def test_repeated_rows_take_one_place(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(1, 80)] + [(100, [0.1, 0.2, 0.3])]
    near = (90, [0.1, 0.2, 0.31])
    frame = spark.createDataFrame([(*r, 0) for r in [*rows, near] + [near] * 500 + [rows[-1]] * 3], SCHEMA).repartition(40)
    assert {q: [v for v, _ in own] for q, own in grouped(nearest_neighbours(frame)).items()} == {
        q: [v for v, _ in own] for q, own in brute_force([*rows, near], 100).items()
    }


def test_recall(spark, data_root):
    frame = read_corpus_table(spark, os.path.join(data_root, "sf0.1"), "embeddings")
    expected = brute_force([(r.vec_id, r.embedding) for r in frame.collect()], 100)
    found = grouped(nearest_neighbours(frame))
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in own}) for q, own in expected.items())
    assert hits / sum(map(len, expected.values())) >= 0.9


def test_empty_table(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA)).count() == 0
    assert nearest_neighbours(spark.createDataFrame([(0, [1.0, 2.0], 1)], SCHEMA)).count() == 0


def test_fitting_does_not_hold_all_distances_of_the_sample():
    sample = np.random.default_rng(3).normal(size=(6_000, 4))
    tracemalloc.start()
    try:
        fit_partitions(sample)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < len(sample) ** 2 * 8 / 4
