"""Chunked byte-level BPE against the tokenizer's own encoding, and the round trip to bytes."""

import hashlib
import os
import random

import numpy as np
import pytest

from candlewatch.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def made_up_texts():
    rng = random.Random(2)
    parts = ["the", " ", "  ", "\n", "\n\n ", "don't", "we'll", "'s", "12", "x9", "é", "漢字", "...", "\x1c", " ", "😀", "<|endoftext|>", "\t", "'"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 400))) for _ in range(60)] + ["a" * 500, " " * 300, "", None]


@pytest.mark.parametrize("chunk_chars", [7, 64, 1 << 16])
def test_chunks_encode_like_the_whole_text(spark, ranks, chunk_chars):
    texts = made_up_texts()
    texts.append(texts[0])
    docs = spark.createDataFrame([(i % 64, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoding = byte_bpe._encoding(ranks)
    got = byte_bpe.encode_documents(docs, ranks, chunk_chars)
    want = sorted((i % 64, np.array(encoding.encode_ordinary(t or ""), dtype="<u4").tobytes()) for i, t in enumerate(texts))
    assert sorted((r.doc_id, bytes(r.ids)) for r in got.collect()) == want


def test_decoding_gives_the_text_back(spark, ranks):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.decoded_sha256 for r in byte_bpe.encoding_digests(docs, ranks).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
    assert byte_bpe.encoding_digests(docs.limit(0), ranks).count() == 0
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks, chunk_chars=50), ranks)
    assert {r.doc_id: bytes(r.content).decode() for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}
