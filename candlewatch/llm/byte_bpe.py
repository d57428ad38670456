"""Byte-level BPE: encode whole texts to token ids and ids back to the exact bytes.

A text is cut into chunks that overlap a little, and the split pattern cuts each chunk into pre-tokens on its own.  A
chunk may begin inside a true pre-token.  But the pattern never looks back, so from the first boundary that two
neighbouring chunks share, both cut the text alike, and they are stitched there.  A pre-token that is longer than a chunk
is matched once as a whole.  The pre-tokens are then encoded one by one; decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewatch.llm.storage import text_batches

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from the start of one chunk to the start of the next.
CHUNK_CHARS = 1 << 12
#: Characters that a chunk runs on into the next one.
OVERLAP = 64
#: A pre-token that ends this near to the end of its chunk may depend on what follows.
_LOOK_AHEAD = 3
#: Pre-tokens whose ids a task remembers.
_REMEMBERED = 1 << 20

# The regex module counts four control characters as \s that the tokenizer does not, hence the named property.
_PIECES = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(hashlib.md5(ranks).hexdigest(), pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str) -> bytes:
    """The content of a rank file: about a megabyte, whatever the size of the corpus."""
    with open(path, "rb") as file:
        return file.read()


def decoded(encoding: tiktoken.Encoding, ids: list[np.ndarray]) -> pa.Array:
    """The bytes of all tokens of each list of ids, one after the other."""
    return pa.array([encoding.decode_bytes(i.tolist()) for i in ids], pa.binary())


def pre_tokens(text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP) -> list[str]:
    """The pre-tokens of ``text``, stitched from those of its chunks."""
    chunks = [(start, min(start + size + overlap, len(text))) for start in range(0, len(text), size)]
    out, at = [], 0
    for (start, end), pieces in zip(chunks, [_PIECES.findall(text, *chunk) for chunk in chunks]):
        bounds = start + np.cumsum([0, *map(len, pieces)])
        sure = len(bounds) if end == len(text) else int(np.searchsorted(bounds, end - _LOOK_AHEAD, "right"))
        while at < min(start + size, len(text)):
            place = int(np.searchsorted(bounds[:sure], at))
            if place < sure - 1 and bounds[place] == at:
                # Shared with the text so far: the chunk's own pre-tokens hold from here on.
                until = min(int(np.searchsorted(bounds, start + size)), sure - 1)
                out += pieces[place : max(until, place + 1)]
                at = int(bounds[max(until, place + 1)])
            else:
                piece = _PIECES.match(text, at)
                out.append(piece.group())
                at = piece.end()
    return out


class _Ids(dict):
    """Token ids of each pre-token met so far."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[piece] = ids = self.encoding.encode_ordinary(piece)
        return ids


def encode_documents(docs: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS, with_content: bool = False) -> DataFrame:
    """Token ids of every whole text.

    ``docs`` has doc_id and text; further columns are ignored.  Returns one row for each input row: doc_id and
    ``ids``, the ids as little-endian unsigned 32-bit integers in one binary value.  A null or empty text has no ids.
    Strings that look like special tokens are ordinary text.  ``with_content`` adds the bytes that the ids decode to.
    """
    shared = text_batches(docs.sparkSession).sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        ids_of = _Ids(encoding)
        for batch in batches:
            pieces = [pre_tokens(text or "", chunk_chars) for text in batch.column(1).to_pylist()]
            ids = [np.fromiter(chain.from_iterable(map(ids_of.__getitem__, p)), dtype="<u4") for p in pieces]
            columns = {"doc_id": batch.column(0), "ids": pa.array([i.tobytes() for i in ids], pa.binary())}
            if with_content:
                columns["content"] = decoded(encoding, ids)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary" + ", content binary" * with_content)


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``content``: the bytes of all tokens, one after the other."""
    shared = text_batches(encoded.sparkSession).sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            content = decoded(encoding, [np.frombuffer(v or b"", dtype="<u4") for v in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, content], names=["doc_id", "ids", "content"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, content binary")


def encoding_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every text, and return doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    return encode_documents(docs, ranks, with_content=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("content", 256).alias("decoded_sha256"),
    )
