"""Token counts and token files against the tokenizer library called on each whole text."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from railyard.llm.token_files import RUN_IDS, pack, read_token_files, token_file_report, unpack, write_token_files
from railyard.llm.tokens import TextEncoder, token_count_report

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    parts = [" ", "  ", "\n", " \n ", "\t", " ", "　", " ", "\x1c", "word", "it's", "d'été", "1234", "!?", "漢字", "🙂", "<|endoftext|>", "<", "é", "The", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    return [*texts, None, "", " ", "a " * 4000, "b" * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def plain(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(documents, texts, tokenizer):
    rows = token_count_report(documents(texts), PATH, limit=20).collect()
    for row, text in zip(sorted(rows), texts, strict=True):
        n = len(plain(tokenizer, text))
        assert tuple(row)[1:] == (len((text or "").encode()), n, n > 20), repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_get_whole_texts(name):
    import pyarrow as pa

    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["One  two", "", "One  two", "three\nfour"]
    ids, lengths = encoder.ids(pa.array(texts))
    assert ids.tolist() == [i for t in texts for i in encoder.encode_all([t])[0]]
    assert lengths.tolist() == [len(encoder.encode_all([t])[0]) for t in texts]


@pytest.mark.parametrize("top", [1, 2, 300, 50_257, 1 << 31, 1 << 62])
def test_packing_round_trip(top):
    rng = np.random.default_rng(top)
    for n in (0, 1, RUN_IDS - 1, RUN_IDS, 3 * RUN_IDS + 7):
        ids = rng.integers(0, top, n).astype(np.uint64) >> rng.integers(0, 20, n).astype(np.uint64)
        words, offsets, escapes = pack(ids)
        assert (unpack(words, escapes) == ids).all()
        if n > RUN_IDS:
            assert (unpack(words[offsets[1] :], escapes) == ids[RUN_IDS:]).all()


def test_files_hold_every_document_in_order(documents, texts, tokenizer, tmp_path):
    frame = documents([(i * 7 % 409 if i else None, t, "web") for i, t in enumerate(texts)] + [(5, "again", "web"), (5, "again", "web")])
    rows = sorted(token_file_report(frame, str(tmp_path / "ids"), PATH).collect(), key=lambda r: r.start)
    stored = {}
    for doc_id, text in frame.select("doc_id", "text").collect():
        ids = np.array([*plain(tokenizer, text), 0], "<u4")
        stored.setdefault(doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
    start = 0
    for row in rows:
        assert row.start == start
        start += row.n_tokens
        stored[row.doc_id].remove((row.n_tokens, row.ids_crc32))
    assert not any(stored.values())
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order)


def test_empty_table(spark, documents, tmp_path):
    write_token_files(documents([]), str(tmp_path / "none"), PATH)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
