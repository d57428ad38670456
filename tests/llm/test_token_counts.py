"""Token counts against the tokenizer library with the same unigram vocabulary."""

import os
import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from candlewatch.llm import token_counts


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def library_count(vocabulary):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace("▁", "always", True)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


def made_up_texts():
    rng = random.Random(9)
    parts = ["the", "ing", " ", "  ", "\n", "a", "bb", "é", "漢", "😀", "☃☃", "▁", "12", "tion", ".", "Zürich", "\x07"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(400)]


def test_counts_match_the_library(spark, vocabulary):
    texts = [*made_up_texts(), "", None, " ", "word " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, N_TOKENS string")
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(docs, vocabulary).collect()}
    count = library_count([(p, s) for p, s in vocabulary])
    assert {i: (got[i], count(t or "")) for i, t in enumerate(texts) if got[i] != count(t or "")} == {}
    assert token_counts.with_token_counts(docs.limit(0), vocabulary).count() == 0


def test_ties_go_to_the_piece_that_starts_first():
    vocabulary = [("▁", -1.0), ("a", -1.0), ("aa", -2.0), ("aaa", -3.0), ("▁a", -2.0), ("b", -1.5)]
    count = library_count(vocabulary)
    counter = token_counts.PieceCounter(vocabulary)
    for text in ("a", "aa", "aaa", "aaaa", "ab", "ba", "xx", "axxa", "xax", "aaaaaaab"):
        assert counter.count(text) == count(text), text
