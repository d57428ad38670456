"""Number of tokens of each text under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character of a word.  Dynamic programming
keeps, for each position, the best score and the number of pieces on the way to it.  The rules are those of the
tokenizer: of equal scores the piece that starts first wins, a character that is no piece scores ten less than
the worst piece, and neighbouring unknown characters count as one token.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from candlewatch.llm.storage import add_columns, text_batches

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose counts a worker remembers.
CACHED_WORDS = 500_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece file, without its control, byte and unknown entries."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


class PieceCounter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, vocabulary: Iterable[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        vocabulary = list(vocabulary)
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of one word by Viterbi; only scores and counts are carried."""
        pieces: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            pieces[end].append(piece)
        best, count, open_end = [0.0], [0], [False]  # open_end: the best path ends in an unknown character
        for end, found in enumerate(pieces, 1):
            top = None
            for size, score in sorted(found, reverse=True):  # the piece that starts first comes first
                value = score + best[end - size]
                if top is None or value > top:
                    top, start, unknown = value, end - size, False
            if not found or found[-1][0] != 1:
                value = self.unknown + best[end - 1]
                if top is None or value > top:
                    top, start, unknown = value, end - 1, True
            best.append(top)
            count.append(count[start] + (not (unknown and open_end[start])))
            open_end.append(unknown)
        return count[-1]

    def count(self, text: str) -> int:
        """Tokens of a text.  A word begins at each space, and the first one has a space put before it."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").removeprefix(" ").split(" ")
        known = self.known
        total = 0
        for word in words:
            size = known.get(word)
            if size is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                size = known[word] = self.count_word(SPACE + word)
            total += size
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: tuple[tuple[str, float], ...]) -> PieceCounter:
    return PieceCounter(vocabulary)


def with_token_counts(docs: DataFrame, vocabulary: Iterable[tuple[str, float]]) -> DataFrame:
    """``docs`` with n_tokens, the number of tokens of each whole text; zero for null and empty texts."""
    shared = text_batches(docs.sparkSession).sparkContext.broadcast(tuple(vocabulary))

    def make(texts: list[bytes | None]) -> list[pa.Array]:
        counter = _counter(shared.value)
        return [pa.array([counter.count((t or b"").decode()) for t in texts], pa.int64())]

    return add_columns(docs, "text", StructType([StructField("n_tokens", LongType())]), make)
