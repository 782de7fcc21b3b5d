"""Components of near duplicates against all pairs of sets."""

from __future__ import annotations

import random
import re

import pytest

from railyard.llm import near_duplicates
from railyard.llm.near_duplicates import connected, drop_near_duplicates, link_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} - {()}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def all_pairs(rows, percent, size):
    sets = [shingles(t, size) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    prose = lambda n: [rng.choice("of the and in".split()) if rng.random() < 0.5 else rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(n)]
    texts = []
    for _ in range(12):
        base = prose(rng.choice([3, 12, 40, 80, 200]))
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(["of", "new" + str(rng.random())])
            texts.append(" ".join(copy))
            base = rng.choice([base, copy])
    texts += [None, "", " \n", "One two", "one  TWO", "one", "two one", "of the and", "OF the and", texts[0].upper(), texts[1]]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("percent, size", [(90, 3), (80, 5)])
def test_components_equal_all_pairs(documents, rows, percent, size):
    found = link_near_duplicates(documents([(d, t, "web") for d, t in rows]), percent, size)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows, percent, size)


def test_one_document_of_each_component_stays(documents, rows):
    frame = documents([(d, t, "web") for d, t in rows] + [(None, "no id but words", "web")]).withColumnRenamed("lang", "component_id")
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns
    expected = [doc_id for doc_id, n, root in all_pairs(rows, 80, 5) if n == 0 or doc_id == root]
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == expected
    assert kept.filter("doc_id is null").count() == 1


def test_one_row_stays_where_ids_repeat_or_are_missing(documents):
    a, b, c, d = (" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd")
    rows = [(3, a), (7, a + " end"), (7, b), (9, b + " end"), (5, c), (5, c), (5, c + " end"), (None, d), (None, d), (None, d + " end"), (None, a), (8, ""), (8, "")]
    kept = [(r.doc_id, r.text[:1]) for r in drop_near_duplicates(documents([(i, t, "web") for i, t in rows])).collect()]
    assert sorted(kept, key=str) == sorted([(3, "a"), (7, "b"), (5, "c"), (None, "d"), (8, ""), (8, "")], key=str)


def test_frequent_words_are_bounded_over_all_parts(documents, tmp_path, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FREQUENT", 0.1)
    texts = documents([f"the w{i} x{i} y{i}" for i in range(40)]).repartition(40)
    assert near_duplicates._frequent_words(texts, str(tmp_path)).levels.tolist() == [5]  # "the", 40 times


def test_long_chain_is_one_component(spark, tmp_path):
    chain = spark.createDataFrame([((i * 37) % 101, (i * 37 + 37) % 101) for i in range(100)], "a bigint, b bigint")
    assert {tuple(r) for r in connected(chain, str(tmp_path)).collect()} == {(i, 0) for i in range(1, 101)}


def test_empty_table(documents):
    assert link_near_duplicates(documents([])).count() == 0
