"""Clusters against a brute-force version in plain integers, and rows that take no part."""

import hashlib
import math

import numpy as np

from candlewatch.llm.centroids import centroid_clusters, pack, squared_distances, unpack

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def brute_force(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in first[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((distance(v, c), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return sorted((i, k, d, sum(e for _, e, other in found if other == k), total, digest(centres[k])) for i, d, k in found)


def test_distances_on_bit_planes():
    rng = np.random.default_rng(1)
    for size in (1, 40, 1 << 26):
        vectors, centres = rng.integers(-size, size, (50, 64)), rng.integers(-3, 3, (4, 64))
        assert (unpack(pack(vectors)) == vectors).all()
        expected = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
        assert (squared_distances(pack(vectors), pack(centres)) == expected).all()


def test_against_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 1 if i % 9 else 40, 64).round(2).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]  # many copies of one vector
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [None] + [1.0] * 63), (2003, [float("nan")] * 64), (2004, [float("inf")] + [1.0] * 63), (2005, [3e38] * 64), (2006, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(5)
    for clusters, rounds in ((16, 3), (3, 1), (500, 1)):
        found = centroid_clusters(table, clusters, rounds)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, clusters, rounds)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.0] * 64, None), (1, [0.0] * 64, None), (None, [1.0] * 64, None)], SCHEMA)
    assert sorted(r.distance for r in centroid_clusters(table).collect()) == [0, 0, 0]
    assert centroid_clusters(table.limit(0)).columns == centroid_clusters(table).columns
    assert centroid_clusters(table.limit(0)).count() == 0
