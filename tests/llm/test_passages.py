"""Repeated passages against a brute-force count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from railyard.llm import passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, length):
    split = [(d, WORD.findall(t or "")) for d, t in docs]
    count = Counter(tuple(w[i : i + length]) for _, w in split for i in range(len(w) - length + 1))
    result = []
    for doc_id, words in split:
        gone = {j for i in range(len(words) - length + 1) if count[tuple(words[i : i + length])] > 1 for j in range(i, i + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        result.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    prose = lambda n: [rng.choice("abcdefgh") + rng.choice(["", "é", "x1", "\x1c"]) for _ in range(n)]
    shared = [prose(n) for n in (34, 35, 36, 50, 90)]
    rows = []
    for i in range(60):
        words = prose(rng.randint(0, 70))
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = rng.choice(shared)
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "same " * 34), (64, "twin " * 36), (65, rows[3][1]), (65, rows[3][1]), (None, rows[4][1])]
    return rows


@pytest.mark.parametrize("length, block_bytes", [(1, 1500), (5, 8 << 20), (35, 1500), (35, 8 << 20)])
def test_result_equals_brute_force(documents, docs, length, block_bytes):
    frame = documents([(d, t, "web") for d, t in docs])
    rows = passages.remove_repeated_passages(frame, length, block_bytes).collect()
    found = [(r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in rows]
    assert sorted(found, key=str) == brute_force(docs, length)


def test_report_carries_the_digest_of_the_kept_text(documents):
    (row,) = passages.repeated_passage_report(documents(["two  words"])).collect()
    assert tuple(row) == (0, 2, 0, hashlib.sha256(b"two words").hexdigest())


def test_empty_table(documents):
    assert passages.remove_repeated_passages(documents([])).count() == 0


def test_covers_hold_every_distance():
    for period, cover in passages._COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
