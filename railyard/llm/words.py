"""Words of whole texts as 64-bit hashes, computed with numpy inside Spark tasks.

The functions here turn an Arrow column of texts into flat numpy arrays: one
hash per word, where each word lies, and where each text's words begin. Text
is handled in slices, so memory beyond the input itself is a few arrays of one
entry per word, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 19
#: Text to take at a time where each word needs many numbers: they take some twenty times the room of the text.
WORD_SLICE = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
SECOND_BASE = 0xA0761D6478BD642F
_MASK = (1 << 64) - 1


def _byte_codes(separators: bytes, fold_case: bool) -> np.ndarray:
    """A random 64-bit code for every byte value; 0 marks a separator."""
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


#: Words separated by ASCII white space, compared exactly.
PLAIN = _byte_codes(b" \t\n\x0b\x0c\r", fold_case=False)
#: The same words, with A-Z equal to a-z.
FOLDED = _byte_codes(b" \t\n\x0b\x0c\r", fold_case=True)
#: Runs of ASCII letters, digits and non-ASCII characters, with A-Z equal to a-z.
ALPHANUMERIC = _byte_codes(
    bytes(b for b in range(0x80) if not chr(b).isalnum()), fold_case=True
)


@dataclass(frozen=True)
class Words:
    """All words of a column of texts, in order."""

    data: np.ndarray  # the UTF-8 bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # first byte after each word
    hashes: np.ndarray  # one 64-bit hash per word
    first: np.ndarray  # words[first[i]:first[i + 1]] belong to text i

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_TABLES: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the byte base and of its inverse, for positions below ``n``."""
    size = max(_SLICE_BYTES, n)
    if size not in _TABLES:
        _TABLES.clear()
        _TABLES[size] = _powers(_BYTE_BASE, size), _powers(pow(_BYTE_BASE, -1, 1 << 64), size)
    return _TABLES[size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.zeros(1, np.int64)
    if len(texts):
        bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, codes: np.ndarray = PLAIN) -> Words:
    """Split every text into words and hash them; ``codes`` says what separates words."""
    data, bounds = text_bytes(texts)
    inside = codes[data] != 0 if len(data) <= _SLICE_BYTES else np.concatenate(
        [codes[data[i : i + _SLICE_BYTES]] != 0 for i in range(0, len(data), _SLICE_BYTES)]
    )
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(stops, starts[at] + _SLICE_BYTES, "right")))
        low, high = int(starts[at]), int(stops[upto - 1])
        power, inverse = _power_tables(high - low)
        terms = codes[data[low:high]] * power[: high - low]
        own = starts[at:upto] - low
        hashes[at:upto] = np.add.reduceat(terms, own) * inverse[own]
        at = upto
    return Words(data, starts, stops, mix(hashes), np.searchsorted(starts, bounds))


def hash_runs(hashes: np.ndarray, length: int, base: int = _WORD_BASE) -> np.ndarray:
    """One hash for every run of ``length`` consecutive entries, built by doubling."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    result, done, run, size = np.zeros(n, np.uint64), 0, hashes, 1
    while True:
        if length & size:
            result += run[done : done + n] * np.uint64(pow(base, done, 1 << 64))
            done += size
        if done == length:
            return mix(result)
        run = run[:-size] + run[size:] * np.uint64(pow(base, size, 1 << 64))
        size *= 2


def run_starts(words: Words, length: int) -> np.ndarray:
    """For every run of ``length`` words, whether it lies within one text."""
    n = max(0, len(words.hashes) - length + 1)
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))
    return room[:n] >= length


def contains(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, whether ``sorted_values`` holds it.

    A bit table over the low bits rules most values out before the binary search.
    """
    found = np.zeros(len(values), bool)
    if len(sorted_values) and len(values):
        low = np.uint64((1 << max(10, min(24, len(sorted_values).bit_length() + 3))) - 1)
        maybe = np.zeros(int(low) + 1, bool)
        maybe[(sorted_values & low).astype(np.int64)] = True
        at = np.flatnonzero(maybe[(values & low).astype(np.int64)])
        place = np.minimum(np.searchsorted(sorted_values, values[at]), len(sorted_values) - 1)
        found[at] = sorted_values[place] == values[at]
    return found


def covered(starts: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any run ``[start, start + length)``."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.cumsum(edges[:-1]) > 0


def row_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges that hold about ``max_bytes`` of text each, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = int(ends[at - 1]) if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield at, upto
        at = upto
