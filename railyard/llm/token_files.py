"""Token ids of a corpus as compact binary files, and their documents read back.

A token table is a folder of Parquet files with one row per block of about
``BLOCK_IDS`` ids. Spark writes them, so a lost executor or a repeated task
leaves no broken or double file. A block holds whole documents:

========== =====================================================================
shard      number of the range of doc_ids; shards are in ascending order
first      ids of the shard before this block
doc_ids    the documents in the block, ascending
n_ids      the number of ids of each
words      the ids, in 64-bit little-endian words
offsets    first word of every run of ``RUN_IDS`` ids, which begins a new word
escapes    ids of more than 60 bits
========== =====================================================================

A word packs as many ids as fit: its upper 4 bits choose a row of ``PACKING``,
the lower 60 hold the ids, the first one lowest. Row 0 is the escape, a place in
``escapes``. No word depends on the one before, so all are decoded at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.tokens import text_encoder
from railyard.llm.words import row_slices
from railyard.llm.worker_memory import release

BLOCK_IDS = 1 << 20
RUN_IDS = 1 << 10
#: Ids in a word and bits of each, by selector.
PACKING = [(1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_COUNTS = np.array([n for n, _ in PACKING])
_WIDTHS = np.array([bits for _, bits in PACKING], np.uint64)
_SCHEMA = (
    "shard int, first bigint, doc_ids array<bigint>, n_ids array<bigint>, words binary, offsets array<int>, escapes array<bigint>"
)


def _selectors(ids: np.ndarray) -> np.ndarray:
    """For each place, the selector that packs most ids from there on without leaving the run."""
    room = RUN_IDS - np.arange(len(ids)) % RUN_IDS
    widths = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    chosen, widest, size = (widths <= _WIDTHS[-1]).astype(np.int8) * (len(PACKING) - 1), widths, 1
    for selector in range(len(PACKING) - 2, 0, -1):
        count, bits = PACKING[selector]
        # the widest of `count` ids, from two overlapping stretches of `size`
        widest, size = np.maximum(widest[: len(widest) - count + size], widest[count - size :]), count
        if not len(widest):
            break
        chosen[: len(widest)][(widest <= bits) & (room[: len(widest)] >= count)] = selector
    return chosen


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of every run, and the escaped ids, for unsigned 64-bit ids."""
    selectors = _selectors(ids)
    counts, begins = _COUNTS[selectors], np.zeros(len(ids), bool)
    at = np.arange(0, len(ids), RUN_IDS)
    ends = np.minimum(at + RUN_IDS, len(ids))
    while len(at):
        begins[at] = True
        at = at + counts[at]
        inside = at < ends
        at, ends = at[inside], ends[inside]
    starts = np.flatnonzero(begins)
    selectors, counts = selectors[starts].astype(np.uint64), counts[starts]
    words, widths = selectors << np.uint64(60), _WIDTHS[selectors]
    escaped = selectors == 0
    words[escaped] = np.arange(escaped.sum(), dtype=np.uint64)
    for i in range(counts.max(initial=0)):
        rows = np.flatnonzero((counts > i) & ~escaped)
        words[rows] |= ids[starts[rows] + i] << (widths[rows] * np.uint64(i))
    return words, np.searchsorted(starts, np.arange(0, len(ids), RUN_IDS)), ids[starts[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` put into ``words``; any slice of words between runs decodes alone."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(_COUNTS[selectors])
    ids = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for selector in np.unique(selectors):
        count, bits = PACKING[selector]
        rows = np.flatnonzero(selectors == selector)
        places = (ends[rows] - count)[:, None] + np.arange(count)
        payload = words[rows] & np.uint64((1 << 60) - 1)
        if selector:
            ids[places] = payload[:, None] >> (np.arange(count, dtype=np.uint64) * np.uint64(bits)) & np.uint64((1 << bits) - 1)
        else:
            ids[places[:, 0]] = escapes[payload.astype(np.int64)]
    return ids


def _blocks(tokenizer_path: str, end_id: int):
    """Encode the documents of one shard, in order, and pack them into blocks."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for low, high in row_slices(batch["text"], max_bytes=BLOCK_IDS * 4):
                found, lengths = encoder.ids(batch["text"][low:high])
                ids = np.insert(found.astype(np.uint64), np.cumsum(lengths), end_id)
                words, offsets, escapes = pack(ids)
                row = {
                    "shard": shard, "first": first, "doc_ids": batch["doc_id"][low:high].to_pylist(), "n_ids": (lengths + 1).tolist(),
                    "words": words.tobytes(), "offsets": offsets.tolist(), "escapes": escapes.view(np.int64).tolist(),
                }
                first += len(ids)
                yield pa.RecordBatch.from_pylist([row], schema=_ARROW_SCHEMA)
                del found, ids, words, row
                release()

    return encode


_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(), "first": pa.int64(), "doc_ids": pa.list_(pa.int64()), "n_ids": pa.list_(pa.int64()),
        "words": pa.binary(), "offsets": pa.list_(pa.int32()), "escapes": pa.list_(pa.int64()),
    }
)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every text, add ``end_id`` to each and store them at ``path`` in ascending order of doc_id.

    Null texts count as empty. Documents without id come first; repeated ids
    are kept, in an order that depends on their texts alone. Special tokens are
    not added. Nothing may exist at ``path``.
    """
    order = ["doc_id", F.xxhash64("text")]
    in_order = documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(_blocks(tokenizer_path, end_id), _SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a token table: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before, ``n_tokens`` includes the
    end id, and ``ids`` are little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(_SCHEMA).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    begins = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shard_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                escapes = np.array(row["escapes"], np.int64).view(np.uint64)
                ids = unpack(np.frombuffer(row["words"], np.uint64), escapes).astype("<u4")
                n = np.array(row["n_ids"], np.int64)
                ends = np.cumsum(n)
                coded = [ids[end - size : end].tobytes() for end, size in zip(ends.tolist(), n.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["shard_start"] + row["first"] + ends - n), pa.array(n), pa.array(coded, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    located = blocks.join(F.broadcast(begins), "shard")
    return located.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_file_report(documents: DataFrame, path: str, tokenizer_path: str) -> DataFrame:
    """Store ``documents`` as a token table and check it: per document read back, its place, length and CRC-32."""
    write_token_files(documents, path, tokenizer_path)
    stored = read_token_files(documents.sparkSession, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
