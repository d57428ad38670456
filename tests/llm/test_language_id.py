"""Held-out accuracy, spans of mixed text, and Viterbi against all label sequences."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from candlewatch.llm import language_id


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.predicted_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_viterbi_matches_all_sequences():
    rng = np.random.default_rng(1)
    for _ in range(60):
        scores = rng.normal(0, 2, (6, 3))
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(product(range(3), repeat=6), key=value)
        assert abs(value(language_id.best_labels(scores, 1.5)) - value(best)) < 1e-9


def test_mixed_and_odd_texts(spark):
    english = "the quick brown fox jumps over the lazy dog while they think that this is the best thing with nothing "
    russian = "это очень простой текст на русском языке и он нужен только для проверки того что всё работает "
    german = "der schnelle braune fuchs springt über den faulen hund und das ist nicht schlecht für einen fuchs "
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(english, "en"), (russian, "ru"), (german, "de")] * 8)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, english * 3 + german * 3, "x"), (2, russian + "漢字", "x"), (3, None, "x"), (4, "12 ?!", "x"), (5, "", None), (6, "漢字", "x"), (6, english * 2000, "x")]
    table = spark.createDataFrame(odd, "doc_id long, text string, score string")
    got = {(r.doc_id, len(r.text or "") > 1000): r for r in language_id.with_languages(table, model).collect()}
    assert [s.lang for s in got[1, False].spans] == ["en", "de"]
    assert abs(got[1, False].spans[0].end - 3 * len(english)) < 12
    assert got[2, False].lang_pred == "ru" and got[6, True].lang_pred == "en" and got[6, True].score == 1.0
    assert {k[0] for k, r in got.items() if r.lang_pred == "und" and r.score == 0} == {3, 4, 5}
    kept = language_id.keep_languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"))
    assert kept.columns == ["doc_id", "text", "lang"] and kept.count() == len(rows) + 4
    assert language_id.predicted_languages(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_no_better_path_under_any_penalty():
    """Every labelling of short texts, and texts shared by two languages that a third one suits tolerably."""
    rng = np.random.default_rng(6)
    value = lambda scores, path, penalty: scores[np.arange(len(path)), path].sum() - penalty * np.count_nonzero(np.diff(path))
    for penalty in (0.5, 3.0, 12.0):
        for _ in range(150):
            scores = -rng.exponential(penalty / 2, (6, 3)).round(1)
            best = max(value(scores, np.array(path), penalty) for path in product(range(3), repeat=6))
            assert np.isclose(value(scores, language_id.best_labels(scores, penalty), penalty), best)
    shared = np.array([[0.0, -20.0, -1.0]] * 10 + [[-20.0, 0.0, -1.0]] * 10)
    assert language_id.best_labels(shared, 12.0).tolist() == [0] * 10 + [1] * 10


def test_wanted_languages(spark):
    # Made-up sentences in two languages; the last rows have no label or no letters.
    english, german = "the cat and the dog sat on the mat with their hats", "der Hund und die Katze lagen auf der Matte mit ihren Hüten"
    rows = [(i, (english, german)[i % 2], ("en", "de")[i % 2], i) for i in range(60)]
    rows += [(100, german, None, 1), (101, "1 2 3", "en", 1), (102, None, "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    kept = {r.doc_id: r for r in language_id.keep_languages(docs).collect()}
    assert set(kept) == set(range(60)) | {100} and kept[100].lang == "de" and kept[7].score == 7
    assert {r.doc_id for r in language_id.keep_languages(docs, ["de"]).collect()} == {100} | set(range(1, 60, 2))
    assert language_id.keep_languages(docs.limit(0)).columns == docs.columns and language_id.keep_languages(docs.limit(0)).count() == 0
