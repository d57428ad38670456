"""Recall against brute force, exact scores, and rows that take no part."""

import numpy as np
from pyspark.sql import functions as F

from candlewatch.llm.neighbours import fit_forest, in_searched_leaves, nearest_neighbours, needed_share


def brute_force(rows, query_id, k=10):
    own = next(np.array(v, dtype=np.float64) for i, v in rows if i == query_id)
    scored = [(float(np.sqrt(((np.array(v, dtype=np.float64) - own) ** 2).sum())), i) for i, v in rows if i != query_id]
    return sorted(scored)[:k]


def test_recall_on_the_vectors(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0")).collect()
    rows = [(r.vec_id, r.embedding) for r in table.where("embedding is not null").collect()]
    by_query = {}
    for r in found:
        by_query.setdefault(r.query_id, []).append(r)
    right = 0
    for query_id, near in by_query.items():
        near.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in near] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in near] == sorted((r.score, r.vec_id) for r in near)
        right += len({r.vec_id for r in near} & {i for _, i in brute_force(rows, query_id)})
    print("recall", right / (10 * len(by_query)))
    assert len(by_query) == 100 and right / (10 * len(by_query)) >= 0.9


def test_odd_vectors(spark):
    good = [(i, [float(i % 7), 1.0, float(i)]) for i in range(1, 9)] + [(20, [1.0, 1.0, 1.0]), (21, [1.0, 1.0, 1.0])]
    odd = [(30, None), (31, [0.0] * 3), (32, [1.0, None, 2.0]), (33, [float("nan"), 1.0, 1.0]), (34, [float("inf"), 1.0, 1.0]), (35, [1.0]), (None, [1.0] * 3)]
    table = spark.createDataFrame([(i, v, 0) for i, v in good + odd], "vec_id long, embedding array<float>, rank int")
    found = nearest_neighbours(table, table, k=4, share=1.0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert got == {i: brute_force(good, i, 4) for i, _ in good}
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.where(F.lit(False))).count() == 0


def measured(vectors, k=10):
    """Part of all pairs of a query and a row that is measured, and part of the true neighbours that is found."""
    forest = fit_forest(vectors)
    share, queries = needed_share(forest, vectors, k), vectors[5::40]
    looked_at = in_searched_leaves(np.array([forest.search(v, share) for v in queries]), forest.place(vectors))
    distance = ((queries[:, None] - vectors) ** 2).sum(axis=2)
    near = np.argsort(distance, axis=1)[:, 1 : k + 1]
    return looked_at.mean(), np.take_along_axis(looked_at, near, axis=1).mean()


def test_only_searched_leaves_are_measured(spark, data_dir):
    """Clustered vectors need a small part of the pairs; the evenly spread ones of the table are the hardest case."""
    rng = np.random.default_rng(3)
    clustered = rng.normal(size=(40, 1, 64)) + 0.1 * rng.normal(size=(40, 50, 64))
    part, recall = measured(clustered.reshape(-1, 64))
    assert part < 0.1 and recall > 0.9
    rows = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet").where("embedding is not null").collect()
    part, recall = measured(np.array([r.embedding for r in rows], dtype=np.float64))
    assert part < 0.7 and recall > 0.9


def test_large_vectors_with_small_differences(spark):
    """Distances far below the rounding of squared norms still decide."""
    rng = np.random.default_rng(5)
    rows = [(i, [100_000 + float(x) for x in 0.01 * rng.normal(size=16)]) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, table.where("vec_id % 40 = 0"), share=1.0).orderBy("query_id", "rank").collect()
    for i in range(0, 400, 40):
        assert [(r.score, r.vec_id) for r in found if r.query_id == i] == brute_force(rows, i)
