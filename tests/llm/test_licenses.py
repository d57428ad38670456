"""Licence notices against a search of every place, and odd texts."""

import random
import re

from candlewatch.llm.licenses import NOTICES, license_notices, license_report

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, notices int"


def brute_force(text):
    words = WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    found = {}
    for notice in NOTICES:
        starts = [s for s in range(len(words)) if all(s + i < len(words) and words[s + i] == w for i, w in notice.words())]
        if starts:
            found[notice.label, notice.is_name] = starts
    return len(words), found


def test_every_place_is_found(spark):
    rng = random.Random(5)
    vocabulary = sorted({w for n in NOTICES for _, w in n.words()}) + ["plain", "été", "Δ"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(200)]
    for i in range(0, 200, 2):  # whole notices, with other words between
        notice = " ".join(rng.choice(["any", "of"]) if w == "*" else w.rstrip("?") for w in rng.choice(NOTICES).text.split())
        texts[i] += rng.choice([" ", "\n-- ", "é "]) + rng.choice([notice, notice.upper()]) + "."
    texts += [None, "", "...", "MIT-License/mit license", "mİt license, Kit license", "cc by " * 20000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    for row in license_notices(docs).collect():
        n_words, found = brute_force(texts[row.doc_id])
        assert row.n_words == n_words
        assert {(n.label, n.is_name): sorted(n.starts) for n in row.notices} == found
        assert all(0 < n.share <= 1 for n in row.notices)


def test_report(spark):
    docs = [
        (1, "Licensed under the Apache License, Version 2.0. See the MIT license.", 0),
        (2, "An apache. License plates by the mit.", 0),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy", 0),
        (None, None, 0),
    ]
    rows = {r.doc_id: r for r in license_report(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert tuple(rows[1])[1:7] == (12, 2, 3, 10, "apache,mit", "apache,apache-2.0,mit") and rows[1].score == 1.0
    assert tuple(rows[2])[1:7] == (7, 1, 1, 1, "apache", "apache") and rows[2].score == 0.5
    assert tuple(rows[3])[1:7] == (13, 0, None, None, "", "mit")
    assert tuple(rows[None]) == (None, 0, 0, None, None, "", "", 0.0)
    assert license_report(spark.createDataFrame([], SCHEMA)).count() == 0
