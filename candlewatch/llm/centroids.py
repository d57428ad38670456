"""Clustering around centroids, with distances counted on bit planes.

Components are integers.  Plane b of a vector is one 64-bit word that holds bit b of all 64 components, in two's
complement, so the last plane weighs negative.  The dot product of two vectors is then the weighted sum of the set bits
in the AND of each plane of the one with each plane of the other, and distances follow from dot products exactly.

The packed vectors are stored once and every round reads them.  A task returns one sum for each centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewatch.llm.storage import stored
from candlewatch.llm.vectors import MEMBER_SUMS, integer_vectors, matrix, member_sums, moved_centres

#: Components of a vector: the bits of a machine word.
COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3


def pack(vectors: np.ndarray) -> np.ndarray:
    """The bit planes (columns, lowest first) of integer vectors with 64 components (rows)."""
    width = max(int(np.abs(vectors).max(initial=0)).bit_length(), 1) + 1
    bits = (vectors[:, None, :] >> np.arange(width)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def unpack(planes: np.ndarray) -> np.ndarray:
    """The vectors that ``planes`` was packed from."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little")
    return np.einsum("npc,p->nc", bits.reshape(*planes.shape, COMPONENTS), plane_weights(planes.shape[1]))


def plane_weights(width: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(width, dtype=np.int64)
    weights[-1] *= -1
    return weights


def squared_distances(planes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every packed vector (rows) to every packed centroid (columns)."""
    distance = np.zeros((len(planes), len(centres)), dtype=np.int64)
    own, other = plane_weights(planes.shape[1]), plane_weights(centres.shape[1])
    for i, weight in enumerate(own):
        distance += (np.bitwise_count(planes & planes[:, [i]]) * (weight * own)).sum(axis=1)[:, None]
        for j, centre_weight in enumerate(other):
            distance -= np.bitwise_count(planes[:, [i]] & centres[:, j]) * (2 * weight * centre_weight)
    return distance + (unpack(centres) ** 2).sum(axis=1)


def _planes(column: pa.Array) -> np.ndarray:
    """Packed vectors of one width: a vector with fewer planes repeats its last one, which holds the signs."""
    ends = column.offsets.to_numpy()
    widest = int(np.diff(ends).max(initial=1))
    place = np.minimum(ends[:-1, None] + np.arange(widest), ends[1:, None] - 1)
    return column.values.to_numpy().view(np.uint64)[place]


def packed_vectors(table: DataFrame, scale: int = SCALE) -> DataFrame:
    """Rows (vec_id, planes) of the usable vectors with exactly 64 components."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = pack(matrix(batch.column(1), COMPONENTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(planes.view(np.int64)), pa.list_(pa.int64()))], names=["vec_id", "planes"]
            )

    rows = integer_vectors(table, scale).where(F.size("vector") == COMPONENTS)
    return rows.select(F.col("vec_id").cast("long"), "vector").mapInArrow(run, "vec_id long, planes array<long>")


def first_centroids(packed: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; repeated ids are ordered by their planes."""
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = packed.orderBy(drawn.asc_nulls_last(), "planes").limit(clusters).select("planes").collect()
    return unpack(_planes(pa.array([row.planes for row in rows], pa.list_(pa.int64())))) if rows else np.empty((0, COMPONENTS), np.int64)


def centroid_clusters(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """The cluster of every vector in ``table`` (vec_id, embedding; further columns are ignored).

    Each round assigns every vector to its nearest centroid, ties to the smaller number, and moves each centroid to the
    floor of its members' mean; one without members stays.  Returns vec_id, cluster, distance (squared), cluster_inertia
    and inertia (distances summed over the cluster and over all) and centroid_sha256 (of the centroid's components).

    Vectors that are null, of another length than 64, or hold a null, non-finite or immense component are left out.
    Repeated rows count each time.  With fewer vectors than ``clusters`` each one starts a centroid.
    """
    spark = table.sparkSession
    packed = stored(packed_vectors(table, scale), "centroid-planes")
    centres = first_centroids(packed, clusters)
    if not len(centres):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")

    for _ in range(rounds):
        centres = moved_centres(centres, packed.select("planes").mapInArrow(_summing(pack(centres)), MEMBER_SUMS))
    nearest = stored(packed.mapInArrow(_assigning(pack(centres)), "vec_id long, cluster int, distance long"), "centroid-clusters")
    inertia = {row.cluster: row.inertia for row in nearest.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda centre: hashlib.sha256(",".join(map(str, centre.tolist())).encode()).hexdigest()
    facts = [(k, part, sum(inertia.values()), digest(centres[k])) for k, part in sorted(inertia.items())]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return nearest.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _summing(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, totals = np.zeros(len(centres), np.int64), np.zeros((len(centres), COMPONENTS), np.int64)
        for batch in batches:
            planes = _planes(batch.column(0))
            cluster = squared_distances(planes, centres).argmin(axis=1)
            n += np.bincount(cluster, minlength=len(centres))
            np.add.at(totals, cluster, unpack(planes))
        yield member_sums(n, totals)

    return run


def _assigning(centres: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = squared_distances(_planes(batch.column(1)), centres)
            columns = [batch.column(0), pa.array(distance.argmin(axis=1), pa.int32()), pa.array(distance.min(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    return run
