"""Encode whole texts with a tokenizer file inside Spark tasks, and count their tokens.

Byte-level BPE dominates the cost of a corpus job, and the same pieces of text
come up again and again. Texts are therefore split where such a tokenizer always begins a new
piece, before a space and a word and between a word and its punctuation, each distinct piece of a batch is encoded once,
and every Python worker keeps the pieces it has met. The split never changes the
result; other kinds of tokenizer get their texts whole.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.words import row_slices, text_bytes
from railyard.llm.worker_memory import begin, keep_until_other_work, release

#: White space, and the first bytes of white space outside ASCII (and of other characters, which costs only a split).
_NO_SPLIT_BEFORE = [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]
_LETTERS = [*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]
_KEPT_PIECES = 1_000_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: its own if visible, else one from 256 up."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + i) for i, byte in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


class TextEncoder:
    """The token ids of texts, by a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""

    def __init__(self, path: str) -> None:
        self.known: dict[str, bytes] = {}
        self.safe_before: np.ndarray | None = None
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            self.encode_all = SentencePieceProcessor(model_file=path).encode
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self.encode_all = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        parts = json.loads(tokenizer.to_str())
        before = parts["pre_tokenizer"] or {}
        if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not parts["normalizer"]:
            specials = [t["content"].encode() for t in parts["added_tokens"]]
            if not any(b" " in t for t in specials):
                self.encode_word = tokenizer.model.tokenize
                self.safe_before = np.ones(256, bool)
                self.safe_before[_NO_SPLIT_BEFORE + [t[0] for t in specials]] = False
                self.letter, self.mark = np.zeros((2, 256), bool)
                self.letter[_LETTERS] = True
                self.mark[[mark for mark in b".,;:!?" if not any(mark in t for t in specials)]] = True

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts cut into pieces that are encoded alike alone, and the first piece of each text."""
        data, bounds = text_bytes(texts)
        begins = np.zeros(len(data) + 1, bool)
        begins[bounds] = True
        if self.safe_before is not None and len(data) > 1:
            begins[:-2] |= (data[:-1] == 0x20) & self.safe_before[data[1:]]
            begins[1:-1] |= self.letter[data[:-1]] & self.mark[data[1:]]
        offsets = np.flatnonzero(begins)
        pieces = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
        return pieces, np.searchsorted(offsets, bounds)

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece. A single word skips the library's search for words."""
        coded, mixed = {}, pieces
        if self.safe_before is not None:
            mixed = []
            for piece in pieces:
                if piece.removeprefix(" ").isalpha():
                    letters = piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
                    coded[piece] = array("I", [token.id for token in self.encode_word(letters)]).tobytes()
                else:
                    mixed.append(piece)
        coded.update(zip(mixed, (array("I", ids).tobytes() for ids in self.encode_all(mixed)), strict=True))
        return coded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct pieces, where each piece's begin, the piece at each place, and each text's first place."""
        pieces, first = self._pieces(texts)
        distinct = pieces.dictionary_encode()
        found = distinct.dictionary.to_pylist()
        if len(self.known) > _KEPT_PIECES:
            self.known.clear()
        ids = self._encode_pieces([piece for piece in found if piece not in self.known])
        own = [ids.get(piece) or self.known.get(piece, b"") for piece in found]
        # A piece that a batch has only once is rarely met again, and there are many of them.
        uses = np.bincount(distinct.indices, minlength=len(found)).tolist()
        self.known.update((piece, ids[piece]) for piece, n in zip(found, uses, strict=True) if n > 1 and piece in ids and len(piece) <= 64)
        bounds = np.concatenate([[0], np.cumsum([len(coded) // 4 for coded in own], dtype=np.int64)])
        return np.frombuffer(b"".join(own), np.uint32), bounds, distinct.indices.to_numpy(), first

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        _, bounds, places, first = self.encode(texts)
        return np.diff(np.concatenate([[0], np.cumsum(np.diff(bounds)[places])])[first])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the number of ids of each text."""
        ids, bounds, places, first = self.encode(texts)
        n = np.diff(bounds)[places]
        before = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(before[-1]) + np.repeat(bounds[places] - before[:-1], n)
        return ids[at], np.diff(before[first])


@cache
def _load_encoder(path: str) -> TextEncoder:
    keep_until_other_work(_load_encoder.cache_clear)
    return TextEncoder(path)


def text_encoder(path: str) -> TextEncoder:
    """The encoder for a file, kept in each Python worker as long as it encodes texts."""
    begin("encode texts")
    return _load_encoder(path)


def token_count(tokenizer_path: str) -> Callable[[Column], Column]:
    """A function for columns of text: the number of tokens, 0 for null and empty texts.

    Only the counts leave the Python workers. Texts are taken in batches of
    about equal size in bytes. The file has to be readable on every executor.
    """

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(tokenizer_path)
        counts = [encoder.lengths(texts[low:high]) for low, high in row_slices(texts)]
        release()
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return count


def token_count_report(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these are over ``limit``.

    One row per row of ``documents``, repeated rows included; a null text
    counts as empty. Other columns are not read.
    """
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(tokenizer_path)(F.col("text")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
