"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample; every row is then placed in one leaf of each tree.  A query searches all
trees through one shared priority queue: the branch whose splits it misses by least comes next, whatever its tree,
until the leaves hold the wanted share of the sample.  Distances are measured to the rows in these leaves only.

How large that share must be depends on the data: vectors in clear clusters need few leaves, evenly spread ones many.
It is therefore measured on the sample, as the least share that finds the wanted part of the true neighbours there.

Queries come in blocks of bounded size.  Each block is broadcast and meets every partition of the table once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 24
#: Levels of splits; a tree has two to this power leaves.
DEPTH = 6
SAMPLE_ROWS = 8192
#: Part of the true neighbours in the sample that a search must find.
WANTED_RECALL = 0.95
#: Rows of the sample whose neighbours are searched to measure this.
TRIAL_QUERIES = 200
#: Queries in one broadcast block.
BLOCK_QUERIES = 2048
_ROWS = 2048


@dataclass
class Forest:
    """Splits of complete binary trees: node n of a tree has the children 2n+1 (below) and 2n+2 (above)."""

    normals: np.ndarray  # tree, node, dimension
    offsets: np.ndarray  # tree, node
    members: np.ndarray  # tree, leaf, packed bits of the sample
    sample_rows: int

    @property
    def leaves(self) -> int:
        return self.offsets.shape[1] + 1

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector (rows) in each tree (columns)."""
        out = np.empty((len(vectors), len(self.normals)), dtype=np.int64)
        for t, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            above = vectors @ normals.T > offsets
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.leaves.bit_length() - 1):
                node = 2 * node + 1 + above[np.arange(len(vectors)), node]
            out[:, t] = node - len(offsets)
        return out

    def search(self, vector: np.ndarray, share: float) -> np.ndarray:
        """Leaves to look at, as one boolean for each tree and leaf: all of them for a share of 1."""
        if share >= 1:
            return np.ones((len(self.normals), self.leaves), dtype=bool)
        margins = self.normals @ vector - self.offsets
        chosen = np.zeros((len(self.normals), self.leaves), dtype=bool)
        reached = np.zeros(self.members.shape[2], dtype=np.uint8)
        wanted, inner = share * self.sample_rows, self.offsets.shape[1]
        queue = [(0.0, t, 0) for t in range(len(self.normals))]
        steps = 0
        while queue:
            missed, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree, node]
                heapq.heappush(queue, (max(missed, abs(margin)), tree, 2 * node + 1 + int(margin <= 0)))
                node = 2 * node + 1 + int(margin > 0)
            chosen[tree, node - inner] = True
            reached |= self.members[tree, node - inner]
            steps += 1
            if steps % 4 == 0 and np.bitwise_count(reached).sum() >= wanted:
                break
        return chosen


def fit_forest(sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 11) -> Forest:
    """Split each node's part of the sample at the median of its projection on a random direction."""
    rng = np.random.default_rng(seed)
    inner = (1 << depth) - 1
    normals = rng.normal(size=(trees, inner, sample.shape[1]))
    normals /= np.linalg.norm(normals, axis=2, keepdims=True)
    offsets = np.zeros((trees, inner))
    members = np.zeros((trees, inner + 1, len(sample)), dtype=bool)
    for t in range(trees):
        parts = {0: np.arange(len(sample))}
        for node in range(inner):
            rows = parts.pop(node)
            along = sample[rows] @ normals[t, node]
            offsets[t, node] = np.median(along) if len(rows) else 0.0
            parts[2 * node + 1], parts[2 * node + 2] = rows[along <= offsets[t, node]], rows[along > offsets[t, node]]
        for node, rows in parts.items():
            members[t, node - inner, rows] = True
    return Forest(normals, offsets, np.packbits(members, axis=2), len(sample))


def needed_share(forest: Forest, sample: np.ndarray, k: int, recall: float = WANTED_RECALL) -> float:
    """The least share of the sample (in hundredths) whose search finds ``recall`` of the ``k`` nearest rows there.

    A table larger than the sample has nearer neighbours, which are found more often.
    """
    trials = np.unique(np.linspace(0, len(sample) - 1, TRIAL_QUERIES).astype(int))
    near = []
    for at in trials:
        distance = ((sample - sample[at]) ** 2).sum(axis=1)
        distance[at] = np.inf
        near.append(np.argsort(distance, kind="stable")[: min(k, len(sample) - 1)])

    def found(share: float) -> float:
        leaves = [forest.search(sample[at], share) for at in trials]
        reached = [np.unpackbits(np.bitwise_or.reduce(forest.members[chosen], axis=0)) for chosen in leaves]
        return float(np.mean([r[rows].mean() for r, rows in zip(reached, near)])) if len(sample) > 1 else 1.0

    low, high = 0, 100
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (low, middle) if found(middle / 100) >= recall else (middle, high)
    return high / 100


def usable_vectors(table: DataFrame) -> DataFrame:
    """Rows (vec_id, vector of doubles) without nulls, non-finite components and zero vectors."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", vector.alias("vector")).where("vec_id is not null and vector is not null")
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def in_searched_leaves(chosen: np.ndarray, leaf: np.ndarray) -> np.ndarray:
    """Whether each row (columns) lies in a leaf that was chosen for each query (rows)."""
    candidate = np.zeros((len(chosen), len(leaf)), dtype=bool)
    for t in range(leaf.shape[1]):
        candidate |= chosen[:, t, leaf[:, t]]
    return candidate


def closest(queries: np.ndarray, chosen: np.ndarray, ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, leaf: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query position, row id and distance of the k best candidates (more with ties) of each query among some rows."""
    candidate = in_searched_leaves(chosen, leaf) & (ids[:, None] != row_ids)
    found = [(np.empty(0, np.int64), row_ids[:0], np.empty(0))]
    for query, vector in enumerate(queries):
        near = np.flatnonzero(candidate[query])
        distance = np.sqrt(((rows[near] - vector) ** 2).sum(axis=1))
        if len(near) > k:
            best = distance <= np.partition(distance, k - 1)[k - 1]
            near, distance = near[best], distance[best]
        found.append((np.full(len(near), query), row_ids[near], distance))
    return tuple(np.concatenate(x) for x in zip(*found))


def best_of(query: np.ndarray, ids: np.ndarray, distance: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest of each query, ties to the smaller id."""
    order = np.lexsort((ids, distance, query))
    query, ids, distance = query[order], ids[order], distance[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], ids[keep], distance[keep]


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 10, share: float | None = None) -> DataFrame:
    """The ``k`` nearest rows found for each query, by Euclidean distance in double precision.

    Both tables have vec_id and embedding; further columns are ignored.  Returns query_id, rank (from 1), vec_id and
    score (the distance), ties to the smaller vec_id.  A row is never its own neighbour.  Rows that are null, zero,
    not finite or of another length than most take no part.  Repeated rows are separate neighbours; of queries with
    the same vec_id the smallest vector counts.  ``share`` is the share of the rows to look at for each query, by default
    what :func:`needed_share` finds; with 1 the result is exact.
    """
    spark = table.sparkSession
    rows = usable_vectors(table)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["vector"]
    result = spark.createDataFrame([], "query_id long, vec_id long, score double")
    if len(sample):
        size = int(sample.map(len).mode()[0])
        rows = rows.where(F.size("vector") == size)
        fitted_on = np.array([v for v in sample if len(v) == size])
        forest = fit_forest(fitted_on)
        share = share or needed_share(forest, fitted_on, k)
        shared_forest = spark.sparkContext.broadcast(forest)
        wanted = usable_vectors(queries).where(F.size("vector") == size).groupBy("vec_id").agg(F.min("vector").alias("vector"))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chosen = [np.packbits(shared_forest.value.search(v, share)).tobytes() for v in _matrix(batch.column(1), size)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.binary())], names=["vec_id", "vector", "chosen"])

        searches = wanted.mapInArrow(search, "vec_id long, vector array<double>, chosen binary").toLocalIterator()
        while block := [row for _, row in zip(range(BLOCK_QUERIES), searches)]:
            result = result.union(_rank_block(rows, block, shared_forest, size, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return result.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _rank_block(rows: DataFrame, block: list, shared_forest, size: int, k: int) -> DataFrame:
    """The k best candidates that each partition of ``rows`` has for the queries of one block."""
    ids = np.array([row.vec_id for row in block])
    vectors = np.array([row.vector for row in block])
    shared = rows.sparkSession.sparkContext.broadcast((ids, vectors, [bytes(row.chosen) for row in block]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest, (ids, vectors, packed) = shared_forest.value, shared.value
        shape = (len(ids), len(forest.normals), forest.leaves)
        chosen = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8)).reshape(shape).astype(bool)
        best = tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.float64))
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                data = _matrix(part.column(1), size)
                found = closest(vectors, chosen, ids, data, part.column(0).to_numpy(), forest.place(data), k)
                best = best_of(*[np.concatenate(x) for x in zip(best, found)], k)
        columns = [pa.array(ids[best[0]], pa.int64()), pa.array(best[1]), pa.array(best[2])]
        yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    return rows.mapInArrow(rank, "query_id long, vec_id long, score double")
