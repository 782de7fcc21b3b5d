"""Simple statistics of whole texts, such as the share of capitals, computed with numpy inside Spark tasks.

Shares are counts of letters, words or word pairs over their totals. They are
returned as logarithms, which spread small shares out and give most of them a
roughly normal distribution over a corpus, as classifiers expect.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from railyard.llm.words import PLAIN, Words, hash_runs, hash_words, row_slices

#: What is measured, in the order of the numbers in each row's array.
STATISTICS = [
    "words", "word_bytes", "capitals", "digits", "sentence_marks", "other_marks", "line_breaks",
    "repeated_words", "repeated_pairs", "words_with_marks",
]

_SMALLEST_SHARE = 0.003

_CAPITAL, _DIGIT, _SENTENCE, _OTHER, _BREAK = range(1, 6)


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    for code in range(33, 127):
        letter = chr(code)
        kinds[code] = (
            _CAPITAL if letter.isupper() else _DIGIT if letter.isdigit()
            else _SENTENCE if letter in ".,?!;:'\"-" else 0 if letter.isalpha() else _OTHER
        )
    kinds[ord("\n")] = _BREAK
    return kinds


_KINDS = _byte_kinds()


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def _repeats(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, how many of its values occurred in it before; values count as equal if 40 bits agree."""
    keys = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    return np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64), minlength=texts)


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log(part / np.maximum(whole, 1) + _SMALLEST_SHARE)


def _measure(words: Words, texts: int) -> np.ndarray:
    count = np.diff(words.first)
    owner = words.text_of()
    kinds = _KINDS[words.data]
    within = np.concatenate([words.starts, [len(words.data)]])[words.first]  # where each text's first word begins
    within[-1] = len(words.data)
    letters = np.bincount(owner, words.ends - words.starts, texts)
    of_kind = [_sums(kinds == kind, within) for kind in (_CAPITAL, _DIGIT, _SENTENCE, _OTHER, _BREAK)]
    marked = np.diff(np.concatenate([[0], np.cumsum(kinds == _OTHER)])[np.stack([words.starts, words.ends])], axis=0)[0] > 0
    pairs = hash_runs(words.hashes, 2)
    inside = owner[1:] == owner[:-1] if len(owner) else np.zeros(0, bool)
    pair_owner = owner[:-1][inside]
    return np.stack([
        np.log(count + 1.0),
        np.log(letters / np.maximum(count, 1) + 1),
        *[_share(n, letters) for n in of_kind[:4]],
        _share(of_kind[4], count),
        _share(_repeats(words.hashes, owner, texts), count),
        _share(_repeats(pairs[inside], pair_owner, texts), count - 1),
        _share(np.bincount(owner[marked], minlength=texts), count),
    ], axis=1)


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The ``STATISTICS`` of every text; a null text counts as empty."""
    rows = [np.zeros((0, len(STATISTICS)))]
    for low, high in row_slices(texts):
        rows.append(_measure(hash_words(texts[low:high], PLAIN), high - low))
    values = np.concatenate(rows)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
