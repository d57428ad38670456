"""Packed ids against the plain array, and stored documents against the tokenizer's own encoding."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlewatch.llm import token_file


@pytest.mark.parametrize("top", [1, 200, 70_000, 1 << 32])
def test_any_range_can_be_read(top):
    ids = np.random.default_rng(top).integers(0, top, 3000, dtype=np.uint32)
    packed = token_file.PackedIds(token_file.pack_ids(ids))
    assert len(packed) == 3000 and all(packed[i] == ids[i] for i in (0, 7, 511, 512, 513, 2999))
    assert all(np.array_equal(packed.read(a, b), ids[a:b]) for a, b in [(0, 3000), (5, 5), (509, 1600), (2999, 3000)])
    assert len(token_file.PackedIds(token_file.pack_ids(ids[:0])).read(0, 0)) == 0


def test_stored_documents_match_the_tokenizer(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        definition = file.read()
    rng = random.Random(3)
    parts = ["The", " ", "\n", "it's", "12", "É", "é", "́", ".", ",", "...", "x.,", "Σ", "\x1c", " ", "<|endoftext|>", "İ", "cat. "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 80))) for _ in range(200)] + [None, "", "  "]
    rows = [(rng.randrange(-5, 10**6), t, 1) for t in texts] + [(None, "no id", 1), (7, "two", 1), (7, "two", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    got = token_file.read_token_files(token_file.write_token_files(docs, definition, segment_ids=500)).collect()
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    assert token_file.read_token_files(token_file.write_token_files(docs.limit(0), definition)).count() == 0


def test_a_batch_may_hold_more_words_than_are_remembered(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        definition = file.read()
    texts = [b"one two three", b"one two, three four five six seven", b"two eight"]
    want = [ids.tolist() for ids in token_file.WordEncoder(definition).encode(texts)]
    monkeypatch.setattr(token_file, "CACHED_WORDS", 4)
    encoder = token_file.WordEncoder(definition)
    assert [encoder.encode([text])[0].tolist() for text in texts] == want
