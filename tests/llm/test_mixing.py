"""The mix against targets worked out by repeated resharing."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from railyard.llm import mixing


def reshared_targets(sizes, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > most * sizes[s]}
        if not full:
            return target | share
        target |= {s: most * sizes[s] for s in full}
        free -= full
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    rows = [(i, "w " * int(rng.paretovariate(0.9) * 3 % 700), rng.choice(["hot"] * 8 + ["a", "b", "é", "Z", None])) for i in range(3000)]
    rows += [(5000 + i, "x y", "tiny") for i in range(3)] + [(6000, None, "empty"), (6001, "", "empty"), (None, "no id", "a")]
    return rows + [(7000, "same row", "b")] * 5


def test_targets_copies_and_sizes(documents, rows, monkeypatch):
    monkeypatch.setattr(mixing, "_BLOCK_DOCUMENTS", 500)
    result = mixing.mixture_report(documents(rows)).collect()
    assert len(result) == len(rows)
    sizes, taken = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = reshared_targets(sizes, 3)
    source_of = defaultdict(set)
    for doc_id, _, source in rows:
        source_of[doc_id].add(source)
    for r in result:
        (source,) = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert r.taken in {r["size"] * n for n in range(4)}
        taken[source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.05, abs=700), source
    again = mixing.mixture_report(documents(rows[::-1]).repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, result))


def test_mixture_repeats_whole_rows(documents, rows):
    frame = documents(rows).withColumnRenamed("lang", "mix")
    copies = Counter({r.doc_id: 0 for r in frame.collect()})
    taken = mixing.take_mixture(frame)
    assert taken.columns == frame.columns
    copies.update(r.doc_id for r in taken.collect())
    assert copies[5000] == copies[5001] == 3
    assert max(n for doc_id, n in copies.items() if doc_id != 7000) == 3


def test_empty_table(documents):
    assert mixing.mixture_report(documents([])).count() == 0
    assert mixing.mixture_report(documents([None])).first().taken == 0
