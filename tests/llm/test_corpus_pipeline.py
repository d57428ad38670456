"""The whole pipeline on a small made-up corpus, and on an empty one."""

import os

import numpy as np
import tiktoken

import corpus_pipeline
from candlewatch.llm import byte_bpe

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, docs, benchmark):
    rows = [(i, text, lang, "made up", len(text or "")) for i, text, lang in docs]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding: tiktoken.Encoding = byte_bpe._encoding(ranks)
    tokens = corpus_pipeline.run(spark, str(folder)).collect()
    return {r.doc_id: encoding.decode(np.frombuffer(r.ids, dtype="<u4").tolist()) for r in tokens}


def test_stages_take_effect(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(8)
    words = [f"{a}{b}{c}" for a in "btkls" for b in "aeiou" for c in ("n", "rd", "st", "ck")]
    text = lambda n=120: " ".join(rng.choice(words, n))
    passage, question = text(60), text(12)
    docs = {i: text() for i in range(20)}
    docs |= {30: docs[3], 31: docs[3] + " end"}  # copies
    docs |= {40: f"{text()} {passage} {text()}", 41: f"{text()} {passage} {text()}"}  # a shared passage
    docs |= {50: f"{text()} {question} {text()}", 60: None, 61: "12 34", 62: ""}
    german = {i: " ".join(rng.choice(["über", "größer", "straße", "mädchen", "hören", "weiß", "schön"], 150)) for i in range(70, 75)}
    rows = [(i, t, "en") for i, t in docs.items()] + [(i, t, "de") for i, t in german.items()]

    kept = run(spark, tmp_path / "all", rows, [(1, question)])
    assert set(range(3)) | set(range(4, 20)) <= set(kept) and len({3, 30, 31} & set(kept)) == 1
    assert all(kept[i] == docs[i] for i in range(20) if i in kept)
    assert passage not in kept[40] + kept[41] and kept[40].startswith(docs[40][:100])
    assert not {50, 60, 61, 62} & set(kept) and set(german) & set(kept)

    monkeypatch.setattr(corpus_pipeline, "LANGUAGES", ("de",))
    chosen = run(spark, tmp_path / "chosen", rows, [(1, question)])
    assert chosen and set(chosen) <= set(german)


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], []) == {}
