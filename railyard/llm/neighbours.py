"""Nearest neighbours of vectors through learned partitions.

The index is fitted on a bounded sample: a graph joins each sampled vector with
its nearest ones, the graph is cut into partitions of about equal size that
keep neighbours together, and a small classifier learns which partition a
vector belongs to. It then places every vector of the table in its most probable
partition, and sends each query to its most probable few, where distances to all
vectors are computed exactly. How many partitions a query visits follows from
the recall that the sample shows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CELL_ROWS, _CELL_QUERIES = 20_000, 2_000


@dataclass(frozen=True)
class PartitionModel:
    """A linear classifier over partitions, and how many of them a query visits."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray  # one row for each component and a last one for the constant
    visits: int

    def rank(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable partitions of each vector, most probable first."""
        scores = (vectors - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-scores, axis=1, kind="stable")[:, :n]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix of doubles."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _nearest(queries: np.ndarray, vectors: np.ndarray, n: int) -> np.ndarray:
    """Rows of the ``n`` vectors nearest to each query, itself left out; queries are rows of ``vectors``."""
    found, squares = [], (vectors**2).sum(axis=1)
    for low in range(0, len(queries), 100):
        distance = squares - 2 * queries[low : low + 100] @ vectors.T
        distance[np.arange(len(distance)), low + np.arange(len(distance))] = np.inf
        found.append(np.argpartition(distance, n, axis=1)[:, :n].copy())  # a view would keep the whole order
    return np.concatenate(found)


def _cut_graph(vectors: np.ndarray, neighbours: np.ndarray, parts: int) -> np.ndarray:
    """Partitions of about equal size that keep neighbours together.

    The start is a split at medians along the directions of greatest spread.
    After that, vectors move to the partition that holds most of their
    neighbours, those with most to gain first, as long as there is room.
    """
    label = np.zeros(len(vectors), int)
    for step in range(parts.bit_length() - 1):
        for part in range(1 << step):
            rows = np.flatnonzero(label == part)
            own = vectors[rows] - vectors[rows].mean(axis=0)
            along = own @ np.linalg.eigh(own.T @ own)[1][:, -1]
            label[rows[np.argsort(along, kind="stable")[len(rows) // 2 :]]] += 1 << step
    room = int(1.1 * len(vectors) / parts) + 1
    reached = np.concatenate([neighbours.ravel(), np.repeat(np.arange(len(vectors)), neighbours.shape[1])])
    source = np.concatenate([np.repeat(np.arange(len(vectors)), neighbours.shape[1]), neighbours.ravel()])
    for _ in range(15):
        ties = np.zeros((len(vectors), parts), np.int32)
        np.add.at(ties, (source, label[reached]), 1)
        best = ties.argmax(axis=1)
        gain = ties.max(axis=1) - ties[np.arange(len(label)), label]
        size, moved = np.bincount(label, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)].tolist():
            if size[best[row]] < room:
                size[label[row]] -= 1
                size[best[row]] += 1
                label[row] = best[row]
                moved += 1
        if not moved:
            break
    return label


def _fit_classifier(inputs: np.ndarray, label: np.ndarray, parts: int, rounds: int = 300) -> np.ndarray:
    """Weights of a softmax regression, by gradient descent with momentum."""
    inputs = np.concatenate([inputs, np.ones((len(inputs), 1))], axis=1)
    weights, speed, target = np.zeros((inputs.shape[1], parts)), 0.0, np.eye(parts)[label]
    for _ in range(rounds):
        scores = inputs @ weights
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = inputs.T @ (odds / odds.sum(axis=1, keepdims=True) - target) / len(inputs) + 1e-5 * weights
        speed = 0.9 * speed - 1.0 * slope
        weights = weights + speed
    return weights


def fit_partitions(sample: np.ndarray, parts: int = 16, neighbours: int = 10, recall: float = 0.97) -> PartitionModel:
    """Learn partitions from the rows of ``sample``; ``parts`` is a power of two.

    Queries visit as many partitions as it takes for the share ``recall`` of
    the sample's own neighbours to lie in them, all of them if need be. With
    fewer than 20 rows for each partition there is just one.
    """
    centre = sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])
    scale = float(sample.std()) or 1.0 if len(sample) else 1.0
    if len(sample) < 20 * parts:
        return PartitionModel(centre, scale, np.zeros((sample.shape[1] + 1, 1)), 1)
    graph = _nearest(sample, sample, neighbours)
    label = _cut_graph((sample - centre) / scale, graph, parts)
    model = PartitionModel(centre, scale, _fit_classifier((sample - centre) / scale, label, parts), parts)
    order = model.rank(sample, parts)
    place = np.argsort(order, axis=1)  # when each sampled vector would visit each partition
    met = np.take_along_axis(place, order[:, 0][graph], axis=1)
    share = np.cumsum(np.bincount(met.ravel(), minlength=parts)) / met.size
    return PartitionModel(centre, scale, model.weights, int(np.searchsorted(share, recall)) + 1)


def _place(model: PartitionModel, n: int, copies: int | None) -> Callable:
    """Send each vector to its ``n`` most probable partitions.

    Of equal vectors in a batch only the ``copies`` smallest ids go on, each
    once: the rest lose every tie and cannot be among the nearest.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id") if copies else batch
            matrix = _matrix(batch["vector"])
            if copies and len(matrix):
                _, same = np.unique(matrix.view(np.dtype((np.void, matrix.strides[0]))).ravel(), return_inverse=True)
                order = np.argsort(same, kind="stable")
                ids = batch["vec_id"].to_numpy()[order]
                new = np.diff(same[order], prepend=-1).astype(bool) | np.append(True, ids[1:] != ids[:-1])
                order = order[new]
                first = np.searchsorted(same[order], same[order])
                kept = np.sort(order[np.arange(len(order)) - first < copies])
                batch, matrix = batch.take(pa.array(kept)), matrix[kept]
            chosen = model.rank(matrix, n)
            rows = np.repeat(np.arange(len(matrix)), chosen.shape[1])
            sent = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([sent["vec_id"], sent["vector"], pa.array(chosen.ravel())], ["vec_id", "vector", "part"])

    return place


def _without_repeats(vectors: pa.Table) -> pa.Table:
    """Rows that have both their id and their vector in common with another, once."""
    ids = vectors["vec_id"].to_numpy()
    if len(np.unique(ids)) == len(ids):
        return vectors
    rows = np.column_stack([ids.view(np.float64), _matrix(vectors["vector"])])
    return vectors.take(np.unique(rows.view(np.dtype((np.void, rows.strides[0]))).ravel(), return_index=True)[1])


def _search(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` nearest vectors of one cell for each of its queries, by exact distance."""

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        queries, vectors = _without_repeats(queries), _without_repeats(vectors)
        if len(queries) and len(vectors):
            ids, rows = vectors["vec_id"].to_numpy(), _matrix(vectors["vector"])
            asked, squares = _matrix(queries["vector"]), (rows**2).sum(axis=1)
            for low in range(0, len(asked), 100):
                rough = squares - 2 * asked[low : low + 100] @ rows.T
                limit = np.partition(rough, min(k, len(ids) - 1), axis=1)[:, min(k, len(ids) - 1)]
                limit += 1e-9 * (squares.max() + (asked[low : low + 100] ** 2).sum(axis=1))
                for i, query in enumerate(queries["vec_id"][low : low + 100].to_pylist()):
                    near = np.flatnonzero((rough[i] <= limit[i]) & (ids != query))
                    score = np.sqrt(((rows[near] - asked[low + i]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:k]
                    found["query_id"] += [query] * len(best)
                    found["vec_id"] += ids[near[best]].tolist()
                    found["score"] += score[best].tolist()
        return pa.table({"query_id": pa.array(found["query_id"], pa.int64()), "vec_id": pa.array(found["vec_id"], pa.int64()), "score": pa.array(found["score"], pa.float64())})

    return search


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of rows with an id and a vector that has a direction.

    Left out are vectors that are null, all zero, hold null, NaN or infinity,
    or are not as long as most. Rows repeated as a whole count once.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = embeddings.select("vec_id", vector.alias("vector")).filter(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("vector") == (length.n if length else 0))


def nearest_neighbours(embeddings: DataFrame, every: int = 100, k: int = 10, sample_rows: int = 8_000) -> DataFrame:
    """The ``k`` nearest vectors found for each row whose vec_id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in doubles; ties go to the smaller vec_id, and a query's
    own vec_id is no candidate. The partitions are fitted on at most
    ``sample_rows`` vectors, chosen by a hash of the id, each id once; the index then holds
    every usable vector. Partitions are searched in cells of bounded size.
    """
    vectors = usable_vectors(embeddings)
    chosen = vectors.select("vec_id").distinct().orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows)
    chosen = vectors.join(F.broadcast(chosen), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy(F.xxhash64("vec_id"), "vec_id")
    sample = [row.vector for row in chosen.select("vector").toLocalIterator()]
    model = fit_partitions(np.array(sample, np.float64).reshape(len(sample), -1 if sample else 1))
    schema = "vec_id bigint, vector array<double>, part bigint"
    placed = vectors.mapInArrow(_place(model, 1, copies=k + 1), schema)
    asked = vectors.filter(F.col("vec_id") % every == 0).mapInArrow(_place(model, model.visits, copies=None), schema)
    sizes = placed.groupBy("part").agg(F.ceil(F.count("*") / _CELL_ROWS).alias("blocks"))
    loads = asked.groupBy("part").agg(F.ceil(F.count("*") / _CELL_QUERIES).alias("turns"))
    cells = F.broadcast(sizes.join(loads, "part"))  # one row for each partition
    salt = F.xxhash64("vec_id")
    turns, blocks = (F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("turns", "blocks"))
    right = placed.join(cells, "part").withColumns({"turn": turns}).withColumn("block", F.pmod(salt, F.col("blocks")))
    left = asked.join(cells, "part").withColumns({"block": blocks}).withColumn("turn", F.pmod(salt, F.col("turns")))
    keys = ["part", "block", "turn"]
    left, right = (side.select("vec_id", "vector", *keys).groupBy(*keys) for side in (left, right))
    found = left.cogroup(right).applyInArrow(_search(k), "query_id bigint, vec_id bigint, score double").distinct()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
