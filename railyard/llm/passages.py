"""Remove passages that occur more than once in a corpus.

A window is a run of ``length`` consecutive words of one document. Every word
in a window that also starts somewhere else, in the same document or another,
is removed.

Comparing all windows would move a hash for every word of the corpus. A
difference cover avoids that: of the word positions modulo a period, only those
in the cover are anchors, chosen so that any two positions can be shifted by
less than one period onto anchors together. Two equal windows therefore share
an aligned pair of equal, shorter runs that begin at anchors. So

1. the short runs at anchors (about a quarter of all positions) are compared;
2. only around repeated ones are whole windows hashed and compared;
3. the words of repeated windows are removed.

Documents are dealt over blocks of bounded size by a hash of their content. A
block sends each hash it holds at most twice, whatever the number of its
copies, so a passage that fills a third of the corpus costs no task more than a
few entries for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.words import (
    SECOND_BASE,
    Words,
    contains,
    covered,
    hash_runs,
    hash_words,
    row_slices,
    run_starts,
)

#: Smallest difference covers of some periods: every distance modulo the period is a difference of two members.
_COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
_SENT = "part bigint, block bigint, keys binary"


def _period(length: int) -> int:
    """The largest period that leaves anchored runs of at least two fifths of a window."""
    return max(p for p in _COVERS if p == 1 or 5 * (length - p + 1) >= 2 * length)


def _repeated(keys: np.ndarray, copies: int) -> np.ndarray:
    """For keys in order, which equal the key ``copies`` places before."""
    same = np.zeros(len(keys), bool)
    same[copies:] = (keys[copies:] == keys[:-copies]).all(axis=1)
    return same


def _in_order(keys: np.ndarray) -> np.ndarray:
    return np.lexsort(keys.T[::-1]) if keys.shape[1] > 1 else np.argsort(keys[:, 0])


def _send(keys: np.ndarray, block: int, parts: int) -> pa.Table:
    """A block's keys, each at most twice, dealt over parts by value."""
    keys = keys[_in_order(keys)]
    keys = keys[~_repeated(keys, 2)]
    bounds = np.searchsorted(keys[:, 0], np.arange(1, parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts))
    slices = np.split(keys, bounds)
    sent = [(part, block, own.tobytes()) for part, own in enumerate(slices) if len(own)]
    columns = zip(*sent, strict=True) if sent else [()] * 3
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["part", "block", "keys"])


def _received(rows: pa.Table, lanes: int) -> list[np.ndarray]:
    return [np.frombuffer(keys, np.uint64).reshape(-1, lanes) for keys in rows["keys"].to_pylist()]


def _find_repeated(lanes: int) -> Callable[[pa.Table], pa.Table]:
    """Tell each block which of the keys it sent occur more than once."""

    def find(rows: pa.Table) -> pa.Table:
        sent = _received(rows, lanes)
        keys, sender = np.concatenate(sent), np.repeat(np.arange(len(sent)), [len(x) for x in sent])
        order = _in_order(keys)
        keys, sender = keys[order], sender[order]
        again = _repeated(keys, 1)
        again[:-1] |= again[1:]
        keys, sender = keys[again], sender[again]
        by_sender = np.argsort(sender, kind="stable")
        answers = np.split(keys[by_sender], np.searchsorted(sender[by_sender], np.arange(1, len(sent))))
        return pa.table({"block": rows["block"], "keys": pa.array([a.tobytes() for a in answers], pa.binary())})

    return find


def _window_keys(words: Words, length: int) -> np.ndarray:
    return np.stack([hash_runs(words.hashes, length), hash_runs(words.hashes, length, SECOND_BASE)], axis=1)


def _word_slices(documents: pa.Table) -> Iterator[tuple[pa.Table, Words]]:
    for low, high in row_slices(documents["text"]):
        rows = documents.slice(low, high - low)
        yield rows, hash_words(rows["text"])


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the short runs that begin at anchors."""
    period = _period(length)
    short = length - period + 1
    place = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
    at = np.isin(place % period, _COVERS[period])[: max(0, len(place) - short + 1)]
    at = np.flatnonzero(at & run_starts(words, short))
    return at, hash_runs(words.hashes, short)[at]


def _send_anchors(length: int, parts: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def send(key: tuple, documents: pa.Table) -> pa.Table:
        found = [_anchors(words, length)[1] for _, words in _word_slices(documents)]
        return _send(np.concatenate(found)[:, None], key[0].as_py(), parts)

    return send


def _send_windows(length: int, parts: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Send the windows around anchors whose short run is repeated."""
    period = _period(length)

    def send(key: tuple, documents: pa.Table, repeated: pa.Table) -> pa.Table:
        known = np.sort(np.concatenate([np.zeros((0, 1), np.uint64), *_received(repeated, 1)])[:, 0])
        found = [np.zeros((0, 2), np.uint64)]
        for _, words in _word_slices(documents):
            at, hashes = _anchors(words, length)
            at = at[contains(known, hashes)]
            inside = run_starts(words, length)
            near = covered(at, period, len(words.hashes) + period - 1)[period - 1 :][: len(inside)]
            if near.any():
                found.append(_window_keys(words, length)[near & inside])
        return _send(np.concatenate(found), key[0].as_py(), parts)

    return send


def _cut(length: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Join the words outside repeated windows again."""

    def cut(key: tuple, documents: pa.Table, repeated: pa.Table) -> pa.Table:
        known = np.concatenate([np.zeros((0, 2), np.uint64), *_received(repeated, 2)])
        first, second = np.sort(known[:, 0]), np.sort(known[:, 1])
        results = []
        for rows, words in _word_slices(documents):
            removed = np.zeros(len(words.hashes), bool)
            if len(known):
                inside = np.flatnonzero(run_starts(words, length))
                at = inside[contains(first, hash_runs(words.hashes, length)[inside])]
                if len(at):
                    at = at[contains(second, hash_runs(words.hashes, length, SECOND_BASE)[at])]
                removed = covered(at, length, len(removed))
            total = np.concatenate([[0], np.cumsum(removed)])[words.first]
            n_words, n_removed = np.diff(words.first), np.diff(total)
            kept = []
            for text, cut_words, start, end in zip(rows["text"].to_pylist(), n_removed.tolist(), words.first[:-1], words.first[1:], strict=True):
                own = (text or "").encode().split()
                kept.append(b" ".join(compress(own, ~removed[start:end]) if cut_words else own))
            results.append(
                pa.table({"doc_id": rows["doc_id"], "text": pa.array(kept, pa.binary()).cast(pa.string()), "n_words": n_words, "n_removed": n_removed})
            )
        return pa.concat_tables(results)

    return cut


def remove_repeated_passages(documents: DataFrame, length: int = 35, block_bytes: int = 8 << 20) -> DataFrame:
    """One row per document: ``doc_id``, ``text``, ``n_words`` and ``n_removed``.

    ``text`` holds the words outside repeated windows, joined by single spaces;
    ``n_words`` counts the words before, ``n_removed`` those taken out. Words
    are separated by ASCII white space and compared exactly; windows are judged
    on the texts as given. A null text gives an empty text without words. Of a
    document that is in the table twice both copies lose their windows, and
    documents shorter than a window are never cut. Other columns are not read.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // block_bytes))
    blocks = documents.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).alias("block"), "doc_id", "text").groupBy("block")
    answer = "block bigint, keys binary"
    anchors = blocks.applyInArrow(_send_anchors(length, parts), _SENT).groupBy("part").applyInArrow(_find_repeated(1), answer)
    windows = (
        blocks.cogroup(anchors.groupBy("block")).applyInArrow(_send_windows(length, parts), _SENT)
        .groupBy("part").applyInArrow(_find_repeated(2), answer)
    )
    result = "doc_id bigint, text string, n_words bigint, n_removed bigint"
    return blocks.cogroup(windows.groupBy("block")).applyInArrow(_cut(length), result)


def repeated_passage_report(documents: DataFrame, length: int = 35) -> DataFrame:
    """What ``remove_repeated_passages`` leaves of each document, with a SHA-256 in place of the text."""
    cleaned = remove_repeated_passages(documents, length)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
