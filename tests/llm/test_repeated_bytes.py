"""Removal of repeated strings against a search for every window, and the merge against a plain sort."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from candlewatch.llm import repeated_bytes as rb


def slow_report(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t) + 1, dtype=int)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = 1
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((doc_id, len(t), int(gone.sum()), int((np.diff(np.append(0, gone)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(8)
    words = lambda n: " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(n))
    passages = [words(n) for n in (40, 60, 90, 200)]
    rows = []
    for i in range(50):
        parts = [words(rng.randint(0, 60)) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            cut = rng.randint(0, 60)
            parts.insert(rng.randint(0, 3), passage[cut:])
        rows.append((i, " ".join(parts)))
    near = rows[0][1].split()
    near[len(near) // 2] = "changed"
    rows += [(60, rows[1][1]), (1, rows[1][1]), (61, " ".join(near)), (62, None), (63, ""), (64, "a" * 900), (65, "ab" * 300)]
    return rows + [(66, "x" * 199), (67, "x" * 199), (None, rows[2][1]), (68, "\x00" * 250 + "q"), (69, words(10) + "\x00" * 230)]


@pytest.mark.parametrize("shard_rows", [6, 100, 50_000])
def test_report_matches_search_for_every_window(spark, shard_rows):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, kept int")
    got = sorted(map(tuple, rb.repeat_report(docs, shard_rows=shard_rows).collect()), key=str)
    assert got == slow_report(rows, 200)


def test_merge_of_runs_is_a_sort():
    rng = random.Random(1)
    for count in (1, 2, 5, 9):
        runs = [sorted(bytes(rng.choice(b"ab") for _ in range(12)) for _ in range(rng.randint(0, 40))) for _ in range(count)]
        shared = [[0] + [rb.common_prefix(a, b, 0) for a, b in zip(r, r[1:])] if r else [] for r in runs]
        run, place, prefix = rb.merge_runs(runs, shared)
        merged = [runs[r][p] for r, p in zip(run, place)]
        assert merged == sorted(k for r in runs for k in r)
        assert prefix[1:] == [rb.common_prefix(a, b, 0) for a, b in zip(merged, merged[1:])]


def test_front_coding_round_trip():
    rng = np.random.default_rng(2)
    keys = np.array(sorted(map(bytes, rng.integers(0, 2, (300, 20), dtype=np.uint8))))
    keys = np.array([list(k.ljust(20, b"\0")) for k in keys], dtype=np.uint8)
    assert np.array_equal(rb.front_decode(*rb.front_code(keys), 20), keys)


def test_clean_texts_stay(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, len(r[1] or ""), 5) for r in rows], "doc_id long, text string, n_chars long, n_removed int")
    cut = rb.drop_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    clean = {d for d, _, removed, *_ in slow_report(rows, 200) if not removed}
    texts = dict(rows)
    assert all(r.text == texts[r.doc_id] and r.n_removed == 5 for r in cut.collect() if r.doc_id in clean)
    assert rb.drop_repeats(docs.limit(0)).count() == 0
