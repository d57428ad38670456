"""Vectors compressed to one byte for each of their parts, with codebooks searched along a trie.

The vectors of a task are cut into parts.  The distinct parts of one position, in lexicographic order, form a trie: parts
that begin with the same components share a path.  A depth-first walk carries the distances to all codebook entries,
summed over the components so far, so a common prefix is measured once.  At a leaf the smallest sum names the entry, and
the leaf counts as often as its part occurs.

Codebooks are small and move between rounds; vectors stay where they lie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewatch.functions.joins import BROADCAST_MAX_ROWS
from candlewatch.llm.storage import stored
from candlewatch.llm.vectors import MEMBER_SUMS, integer_vectors, large_batches, matrix, member_sums, moved_centres

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Vectors whose parts share one trie.
TRIE_ROWS = 1 << 15
#: Trie nodes measured at once.
_NODES = 1 << 12


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, where each row went, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
    place = np.empty(len(parts), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.bincount(place)


def nearest_entries(parts: np.ndarray, entries: np.ndarray, nodes: int = _NODES) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (ties to the first) and squared distance of each of some distinct, ordered parts.

    A node of the trie is a prefix, known by its first row.  The walk takes up to ``nodes`` neighbouring nodes at a
    time and goes down to their leaves before it turns to the next ones, which bounds the sums held at any time.
    """
    rows, depth = parts.shape
    new = np.ones((rows, depth), dtype=bool)
    new[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    first_row = [np.flatnonzero(new[:, level]) for level in range(depth)]
    parent = [np.zeros(len(first_row[0]), dtype=np.int64)]
    parent += [np.searchsorted(above, below, "right") - 1 for above, below in zip(first_row, first_row[1:])]
    nearest, distance = np.empty(rows, dtype=np.int64), np.empty(rows, dtype=np.int64)
    stack = [(0, 0, len(first_row[0]), np.zeros((1, len(entries)), dtype=np.int64), 0)]
    while stack:
        level, begin, end, sums_above, first_above = stack.pop()
        if end - begin > nodes:
            stack.append((level, begin + nodes, end, sums_above, first_above))
            end = begin + nodes
        at = first_row[level][begin:end]
        sums = sums_above[parent[level][begin:end] - first_above] + (parts[at, level, None] - entries[:, level]) ** 2
        if level + 1 < depth:
            children = np.searchsorted(parent[level + 1], [begin, end])
            stack.append((level + 1, *children.tolist(), sums, begin))
        else:
            nearest[at], distance[at] = sums.argmin(axis=1), sums.min(axis=1)
    return nearest, distance


def vector_codes(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """The code of every vector in ``table`` (vec_id, embedding, label; further columns are ignored).

    Vectors become integers (``scale`` times each component, rounded down) and are cut into ``parts`` equal parts.  Each
    position has a codebook, at first the parts of the vectors with the smallest vec_ids.  A round assigns every part to
    its nearest entry and moves each entry to the floor of its parts' mean; an unused entry stays.

    Returns vec_id, code (an entry number for each part, two hex digits each), error (squared distance to the entries),
    label_error (errors summed over the rows with that label, nulls together) and codebooks_sha256.  Vectors that are
    null or hold a null, non-finite or immense component are left out, and so are those of another length than most.
    Repeated rows count each time.  The length must be a multiple of ``parts``.
    """
    spark = table.sparkSession
    vectors = integer_vectors(table, scale, "label").select(F.col("vec_id").cast("long"), "label", "vector")
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    size = usual["size"]
    if size == 0 or size % parts or entries > 256:
        raise ValueError(f"cannot cut {size} components into {parts} parts with {entries} entries of one byte each")
    vectors = vectors.where(F.size("vector") == size)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    # Codebooks: part, entry, component.
    books = np.array([row.vector for row in first]).reshape(len(first), parts, -1).swapaxes(0, 1).copy()

    for _ in range(rounds):
        sums = vectors.select("vector").mapInArrow(_summing(books), MEMBER_SUMS)
        books = moved_centres(books.reshape(-1, books.shape[2]), sums).reshape(books.shape)
    coded = stored(vectors.select("vec_id", "vector", "label").mapInArrow(_coding(books), _coded_schema(vectors)), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    few_labels = errors.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    joined = coded.join(F.broadcast(errors) if few_labels else errors, F.col("label").eqNullSafe(F.col("of_label")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def _coded_schema(vectors: DataFrame) -> str:
    return f"vec_id long, label {vectors.schema['label'].dataType.simpleString()}, code string, error long"


def _walks(column: pa.Array, books: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each position: the distinct parts, where each row's part went, its number of copies, entry and distance."""
    cut = matrix(column, books.shape[0] * books.shape[2]).reshape(len(column), books.shape[0], -1)
    for position, entries in enumerate(books):
        distinct, place, copies = distinct_parts(cut[:, position])
        yield distinct, place, copies, *nearest_entries(distinct, entries)


def _summing(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in large_batches(batches, TRIE_ROWS):
            for position, (distinct, _, copies, entry, _) in enumerate(_walks(batch.column(0), books)):
                np.add.at(n[position], entry, copies)
                np.add.at(totals[position], entry, distinct * copies[:, None])
        yield member_sums(n.ravel(), totals.reshape(n.size, -1))

    return run


def _coding(books: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in large_batches(batches, TRIE_ROWS):
            code, error = np.empty((len(batch), len(books)), np.uint8), np.zeros(len(batch), np.int64)
            for position, (_, place, _, entry, distance) in enumerate(_walks(batch.column(1), books)):
                code[:, position] = entry[place]
                error += distance[place]
            columns = [batch.column(0), batch.column(2), pa.array([row.tobytes().hex() for row in code]), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return run
