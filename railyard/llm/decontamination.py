"""Find and remove training documents that contain passages of a benchmark.

Every run of ``window`` consecutive words of a benchmark item (the whole item,
if it is shorter) is a window, and a document is contaminated when it contains
one, words compared exactly after folding A-Z. The search is a set join with a
prefix filter. A window can only occur where all its shingles occur, so its
rarest shingle is the one token that has to be looked up:

1. count how often each benchmark shingle occurs in all documents;
2. index every window under its rarest shingle and drop windows for which that
   count is zero;
3. look up each document's shingles, keep a match only where the window fits
   between the document's first and last word, and verify the whole window.

The benchmark is handled in parts of at most ``part_bytes`` of text. Each part
is small enough to be broadcast, and a larger benchmark takes more passes over
the documents, which add to the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.words import (
    ALPHANUMERIC,
    SECOND_BASE,
    WORD_SLICE,
    Words,
    contains,
    covered,
    hash_runs,
    hash_words,
    row_slices,
    run_starts,
)
from railyard.llm.worker_memory import begin, release

_SHINGLE = 3
_PASSAGES = "struct<n_words: bigint, n_hit: bigint, spans: array<bigint>, items: array<string>>"


@dataclass(frozen=True)
class Windows:
    """The windows of one part of a benchmark, one array entry per window."""

    item: np.ndarray  # item id as text
    length: np.ndarray  # words in the window
    check: np.ndarray  # two hashes of the whole window
    shingle: np.ndarray  # hash of the shingle it is looked up by
    offset: np.ndarray  # words before that shingle

    def take(self, rows: np.ndarray) -> Windows:
        return Windows(*(getattr(self, name)[rows] for name in self.__dataclass_fields__))


_NONE = Windows(np.zeros(0, object), np.zeros(0, int), np.zeros((0, 2), np.uint64), np.zeros(0, np.uint64), np.zeros(0, int))


def _shingle_length(window_length: int) -> int:
    return min(_SHINGLE, window_length)


def _window_check(hashes: np.ndarray, length: int) -> np.ndarray:
    return np.stack([hash_runs(hashes, length), hash_runs(hashes, length, SECOND_BASE)], axis=1)


def _windows_by_shingle(ids: list[str], texts: list[str | None], window: int) -> Windows:
    """Every window once for each shingle in it."""
    words = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    rows = []
    for item, first, last in zip(ids, words.first[:-1], words.first[1:], strict=True):
        length = min(window, int(last - first))
        if length:
            own = words.hashes[first:last]
            check, shingles = _window_check(own, length), hash_runs(own, _shingle_length(length))
            for offset in range(length - _shingle_length(length) + 1):
                n = len(check)
                rows.append((np.full(n, item, object), np.full(n, length), check, shingles[offset : offset + n], np.full(n, offset)))
    if not rows:
        return _NONE
    return Windows(*(np.concatenate(column) for column in zip(*rows, strict=True)))


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    """Ids and texts of the benchmark's items, streamed in parts of bounded size."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if text:
            ids.append(item)
            texts.append(text)
            size += len(text)
            if size >= part_bytes:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _runs_of(words: Words, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the runs of so many words that lie within one text: first word and hash."""
    for length in lengths:
        inside = np.flatnonzero(run_starts(words, length))
        yield length, inside, hash_runs(words.hashes, length)[inside]


def _count_shingles(documents: DataFrame, shingles: np.ndarray, lengths: list[int]) -> np.ndarray:
    """How often each of the (sorted, distinct) shingles occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin("find passages")
        known, total = shared.value, np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for low, high in row_slices(batch.column(0), WORD_SLICE):
                words = hash_words(batch.column(0)[low:high], ALPHANUMERIC)
                for _, _, found in _runs_of(words, lengths):
                    found = found[contains(known, found)]
                    total += np.bincount(np.searchsorted(known, found), minlength=len(known))
                del words
            del batch  # else it stays while the next one is read
            release()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "n"])

    counted = documents.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    result = np.zeros(len(shingles), np.int64)
    for shingle, n in counted.toLocalIterator():
        result[shingle] = n
    return result


def _index(windows: Windows, shingles: np.ndarray, counts: np.ndarray) -> Windows:
    """Each window that can occur once, under its rarest shingle, sorted by shingle."""
    often = counts[np.searchsorted(shingles, windows.shingle)]
    by_window = np.lexsort((windows.offset, often, windows.check[:, 1], windows.check[:, 0], windows.item.astype(str)))
    ordered, often = windows.take(by_window), often[by_window]
    new = np.ones(len(by_window), bool)
    new[1:] = (ordered.check[1:] != ordered.check[:-1]).any(axis=1) | (ordered.item[1:] != ordered.item[:-1])
    kept = ordered.take(np.flatnonzero(new & (often > 0)))
    return kept.take(np.argsort(kept.shingle, kind="stable"))


def _matches(words: Words, index: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Verified occurrences of indexed windows: first word, and number of the window."""
    starts, which = [], []
    text_start = np.repeat(words.first[:-1], np.diff(words.first))
    text_end = np.repeat(words.first[1:], np.diff(words.first))
    for size, at, found in _runs_of(words, sorted({_shingle_length(n) for n in index.length})):
        hit = contains(index.shingle, found)
        at, found = at[hit], found[hit]
        low, high = np.searchsorted(index.shingle, found), np.searchsorted(index.shingle, found, "right")
        n = high - low
        window = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        at = np.repeat(at, n)
        start = at - index.offset[window]
        fits = (start >= text_start[at]) & (start + index.length[window] <= text_end[at])
        fits &= np.minimum(index.length[window], _SHINGLE) == size
        starts.append(start[fits])
        which.append(window[fits])
    start, window = np.concatenate(starts), np.concatenate(which)
    same = np.zeros(len(start), bool)
    for length in np.unique(index.length[window]):
        rows = np.flatnonzero(index.length[window] == length)
        check = _window_check(words.hashes, int(length))[start[rows]]
        same[rows] = (check == index.check[window[rows]]).all(axis=1)
    return start[same], window[same]


def _search(index: Windows, spark: SparkSession) -> Callable[[Column, Column], Column]:
    """The Arrow function that adds one part's passages to those already found."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(_PASSAGES)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        begin("find passages")
        index, rows = shared.value, []
        for low, high in row_slices(texts, WORD_SLICE):
            words = hash_words(texts[low:high], ALPHANUMERIC)
            start, window = _matches(words, index) if len(index.item) else (np.zeros(0, int), np.zeros(0, int))
            hit = covered(start, index.length[window], len(words.hashes))
            items: dict[int, set[str]] = {}
            for text, item in zip(words.text_of()[start].tolist(), index.item[window].tolist(), strict=True):
                items.setdefault(text, set()).add(item)
            for i, old in enumerate(before[low:high].to_pylist()):
                first, last = words.first[i], words.first[i + 1]
                old = old or {"n_hit": 0, "spans": [], "items": []}
                n_hit, spans = old["n_hit"], old["spans"]
                if i in items:
                    earlier = np.array(spans, int).reshape(-1, 2)
                    own = hit[first:last] | covered(earlier[:, 0], earlier[:, 1] - earlier[:, 0], last - first)
                    n_hit = int(own.sum())
                    spans = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                rows.append((int(last - first), n_hit, spans, sorted(items.get(i, set()).union(old["items"]))))
            del words
        release()
        columns = zip(*rows, strict=True) if rows else [()] * 4
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string())]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["n_words", "n_hit", "spans", "items"]
        )

    return search


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = 16 << 20) -> Column:
    """What each text of ``documents`` shares with the benchmark, as a column to select from ``documents``.

    The column is a struct: ``n_words``, the words of the text; ``n_hit``, those
    inside benchmark windows; ``spans``, the first word and the word after the
    last of each run of such words, one after the other; and ``items``, the ids
    of the items whose windows occur, each once, sorted as text. A null or
    wordless text has no words and shares nothing. Items without words match
    nothing; an item without id goes by the empty text. Repeated documents are
    judged alike, repeated items count once.
    """
    spark = documents.sparkSession
    indexes = []
    for ids, texts in _parts(benchmark, part_bytes):
        windows = _windows_by_shingle(ids, texts, window)
        shingles = np.unique(windows.shingle)
        lengths = sorted({_shingle_length(n) for n in windows.length.tolist()})
        indexes.append(_index(windows, shingles, _count_shingles(documents, shingles, lengths)))
    passages = F.lit(None).cast(_PASSAGES)
    for index in indexes or [_NONE]:
        passages = _search(index, spark)(F.col("text"), passages)
    return passages


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items they come from.

    ``items_sha256`` is the SHA-256 of the ids of those items, sorted as text
    and joined by commas, so that two runs can be compared without listing them.
    """
    found = F.col("passages")
    return documents.select("doc_id", benchmark_passages(documents, benchmark, window).alias("passages")).select(
        "doc_id",
        found.n_words.alias("n_words"),
        found.n_hit.alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found.n_hit > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents, all columns unchanged, that share no window with the benchmark."""
    return documents.filter(benchmark_passages(documents, benchmark, window).n_hit == 0)
