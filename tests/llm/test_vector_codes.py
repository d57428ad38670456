"""Codes against a brute-force version in plain integers, the trie walk, and rows that take no part."""

import hashlib
import math

import numpy as np
import pytest

from candlewatch.llm.vector_codes import distinct_parts, nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def brute_force(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [list(b) for b in zip(*[cut(v) for _, v, _ in sorted(kept, key=lambda r: r[:2])[:entries]])]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((distance(part, entry), k) for k, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, v, _ in kept:
                members[nearest(cut(v)[p], book)[1]].append(cut(v)[p])
            books[p] = [[sum(x) // len(m) for x in zip(*m)] if m else e for m, e in zip(members, book)]
    found = [(i, label, [nearest(part, book) for part, book in zip(cut(v), books)]) for i, v, label in kept]
    errors = {}
    for _, label, near in found:
        errors[label] = errors.get(label, 0) + sum(d for d, _ in near)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{k:02x}" for _, k in near), sum(d for d, _ in near), errors[label], digest) for i, label, near in found)


@pytest.mark.parametrize("nodes", [1, 3, 4096])
def test_trie_walk(nodes):
    rng = np.random.default_rng(3)
    parts, entries = rng.integers(-2, 3, (400, 4)), rng.integers(-2, 3, (9, 4))
    distinct, place, copies = distinct_parts(parts)
    assert (distinct[place] == parts).all() and copies.sum() == 400
    assert distinct.tolist() == sorted(map(list, set(map(tuple, parts.tolist()))))
    nearest, distance = nearest_entries(distinct, entries, nodes)
    expected = ((distinct[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (nearest == expected.argmin(axis=1)).all() and (distance == expected.min(axis=1)).all()


def test_against_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.1, 32).round(2).tolist(), None if i % 5 == 0 else i % 3) for i in range(200)]
    rows += [(500 + i, rows[3][1], 1) for i in range(100)]  # many copies of one vector
    odd = [(-1, None, 1), (-2, [None] + [1.0] * 31, 1), (-3, [float("nan")] * 32, 1), (-4, [3e38] * 32, 1), (-5, [1.0] * 16, 1)]
    table = spark.createDataFrame([(*row, 0) for row in rows + odd], SCHEMA).repartition(5)
    for parts, entries, rounds in ((16, 64, 2), (4, 3, 1), (8, 256, 0)):
        found = vector_codes(table, parts, entries, rounds)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, parts, entries, rounds)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 16, None, 0), (1, [0.5] * 16, None, 0), (None, [1.0] * 16, 2, 0)], SCHEMA)
    found = vector_codes(table)
    assert [r.error for r in found.collect()] == [0, 0, 0]
    assert vector_codes(table.limit(0)).columns == found.columns and vector_codes(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        vector_codes(table, parts=5)
