"""Matches of test items against a plain search for every window."""

import hashlib
import random
import re

import pytest

from candlewatch.llm import decontaminate


def slow_words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_report(doc_id, text, items):
    words, hit, ids = slow_words(text), set(), set()
    for item_id, item in items:
        tokens = slow_words(item)
        size = min(10, len(tokens))
        for a in range(len(tokens) - size + 1) if tokens else ():
            for b in range(len(words) - size + 1):
                if words[b : b + size] == tokens[a : a + size]:
                    hit.update(range(b, b + size))
                    ids.add(str(item_id))
    ids.discard("None")
    return doc_id, len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit)


def made_up_tables():
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "É", "d9", "e", "漢"])
    items = [(i, " ".join(word() for _ in range(rng.randint(8, 30)))) for i in range(12)]
    items += [(10, "short item, Here"), (3, items[3][1]), (None, "no id at all"), (99, None), (98, "?!")]
    docs = []
    for i in range(60):
        filler = lambda: " ".join(word() for _ in range(rng.randint(0, 30)))
        docs.append((i, f"{filler()} {(rng.choice(items)[1] or '').upper().replace(' ', ', ')} {filler()}"))
    docs += [(5, docs[5][1]), (70, None), (71, ""), (72, "..."), (73, "a " * 3000), (74, "x SHORT item here"), (75, "no id at all")]
    return docs, items


@pytest.mark.parametrize("block_words", [30, 1_000_000])
def test_report_matches_plain_search(spark, block_words):
    docs, items = made_up_tables()
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, matches int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination_report(table, benchmark, block_words=block_words)
    assert sorted(map(tuple, got.collect())) == sorted(slow_report(*d, items) for d in docs)
    got = decontaminate.contamination_report(table, benchmark.limit(0), block_words=block_words)
    assert sorted(map(tuple, got.collect())) == sorted(slow_report(*d, []) for d in docs)


def test_longest_match_and_its_place():
    item = [b"w%d" % i for i in range(20)]
    block = decontaminate.index_items([(7, item)], 10)
    document, rows = decontaminate.shard_matches([[b"x"], [b"y", b"z", *item[3:17], b"q"]], block, 10)
    assert document.tolist() == [1]
    assert rows.tolist() == [[7, 3, 2, 14]]


def test_affected_documents_are_removed(spark):
    docs, items = made_up_tables()
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, matches int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = decontaminate.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    clean = sorted(d[0] for d in docs if not slow_report(*d, items)[-1])
    assert sorted(r.doc_id for r in kept.collect()) == clean
    assert decontaminate.drop_contaminated(table, benchmark.limit(0)).count() == len(docs)
    assert decontaminate.drop_contaminated(table.limit(0), benchmark).count() == 0
