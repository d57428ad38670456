"""SimHash groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from candlewatch.llm import simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, radius):
    """Smallest doc_id reachable from each (doc_id, fingerprint)."""
    ids = [d for d, _ in prints]
    while True:
        new = [
            min(ids[j] for j, (_, g) in enumerate(prints) if bin(f ^ g).count("1") <= radius) for _, f in prints
        ]
        if new == ids:
            return ids
        ids = new


def made_up_texts():
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(150)) for _ in range(12)]
    texts = list(base)
    for text in base[:8]:
        for _ in range(8):
            words = text.split()
            words[rng.randrange(150)] = "changed"
            texts.append(" ".join(words))
    return texts + [base[0]] * 5 + [None, "", " \t", "one", "One", "two words", "ÀB c d e É", "x y z"]


def test_components_match_brute_force(spark):
    texts = made_up_texts()
    rows = [(i * 7 % 1000, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    got = sorted(map(tuple, simhash.simhash_components(docs).collect()))
    prints = [(d, slow_fingerprint(t)) for d, t, _ in rows]
    want = sorted((d, f"{f:016x}", c) for (d, f), c in zip(prints, slow_components(prints, 4)))
    assert got == want
    assert len({c for _, _, c in got}) < len(got) - 20


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_near_pairs_match_brute_force(radius):
    rng = np.random.default_rng(radius)
    centre = rng.integers(0, 2**63, 6, dtype=np.uint64).repeat(60)
    flips = np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (360, 3), dtype=np.uint64), axis=1)
    prints, bucket = centre ^ flips, np.sort(rng.integers(0, 4, 360))
    got = {(int(i), int(j)) for a, b in simhash.near_pairs(prints, bucket, radius) for i, j in zip(a, b)}
    want = {
        (i, j) for i in range(360) for j in range(i + 1, 360)
        if bucket[i] == bucket[j] and bin(int(prints[i] ^ prints[j])).count("1") <= radius
    }
    assert got == want


def test_split_buckets_lose_no_link(spark):
    rng = np.random.default_rng(3)
    prints = [int(np.bitwise_xor.reduce(np.int64(1) << rng.integers(0, 60, 2))) for _ in range(300)]
    table = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fp long")
    whole = simhash.connected_components(simhash.fingerprint_links(table.select("fp").distinct(), 4))
    split = simhash.connected_components(simhash.fingerprint_links(table.select("fp").distinct(), 4, bucket_rows=16))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text, 1), (2, text, 2), (2, text, 2), (9, "something else entirely here now", 3), (None, text, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, text, 2), (9, "something else entirely here now", 3)]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
