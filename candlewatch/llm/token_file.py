"""Token ids in directly addressable files: any token can be read without decoding those before it.

An id is cut into chunks of eight bits.  Level 0 holds the lowest chunk of every id, level 1 the next chunk of the
ids that have one, and so on.  A bitmap on each level marks the ids that go on, and a rank directory counts the marks
before every 512th bit, so the place of an id on the next level is found in constant time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewatch.llm.storage import stored, text_batches

END_ID = 1
#: Ids from which a segment of a file is closed; a document is never split.
SEGMENT_IDS = 1 << 19
#: Words whose ids a worker remembers from batch to batch.
CACHED_WORDS = 800_000
_JOINED_WORDS = 1000
_RANK_BITS = 512


def pack_ids(ids: np.ndarray) -> bytes:
    """The levels of ``ids`` (unsigned 32-bit) with their bitmaps and rank directories."""
    rest, parts, sizes = ids.astype(np.uint32), [], []
    while True:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        starts = np.arange(0, len(more), _RANK_BITS)
        ranks = np.cumsum(np.add.reduceat(more, starts, dtype=np.int64)) if len(more) else np.empty(0, np.int64)
        ranks = np.append(0, ranks)[: len(starts)].astype("<u4")
        parts += [ranks.tobytes(), (rest & 0xFF).astype(np.uint8).tobytes(), bitmap.tobytes()]
        sizes.append(len(rest))
        if not more.any():
            return np.array([len(sizes), *sizes], dtype="<u4").tobytes() + b"".join(parts)
        rest = rest[more] >> 8


class PackedIds:
    """Reads single ids or ranges of them from the bytes that ``pack_ids`` returned."""

    def __init__(self, content: bytes) -> None:
        count = int(np.frombuffer(content, "<u4", 1)[0])
        sizes = np.frombuffer(content, "<u4", count, 4).tolist()
        at, self.levels = 4 * (count + 1), []
        for size in sizes:
            blocks, bitmap = -(-size // _RANK_BITS), -(-size // 8)
            ranks = np.frombuffer(content, "<u4", blocks, at)
            chunks = np.frombuffer(content, np.uint8, size, at + 4 * blocks)
            self.levels.append((ranks, chunks, np.frombuffer(content, np.uint8, bitmap, at + 4 * blocks + size)))
            at += 4 * blocks + size + bitmap

    def __len__(self) -> int:
        return len(self.levels[0][1])

    def _rank(self, level: int, at: int) -> int:
        """Marks before bit ``at``."""
        ranks, chunks, bitmap = self.levels[level]
        if not len(chunks):
            return 0
        block = min(at // _RANK_BITS, len(ranks) - 1)
        first = block * _RANK_BITS // 8
        bits = np.unpackbits(bitmap[first : at // 8 + 1], bitorder="little")
        return int(ranks[block]) + int(bits[: at - block * _RANK_BITS].sum())

    def __getitem__(self, at: int) -> int:
        return int(self.read(at, at + 1)[0])

    def read(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        _, chunks, bitmap = self.levels[level]
        out = chunks[start:end].astype(np.uint32)
        if level + 1 < len(self.levels) and start < end:
            more = np.unpackbits(bitmap[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start].astype(bool)
            first = self._rank(level, start)
            out[more] |= self.read(first, first + int(more.sum()), level + 1) << np.uint32(8)
        return out


class WordEncoder:
    """Ids of texts under a tokenizer that never joins text across white space, one word at a time.

    Words repeat, so each is encoded once and its ids are remembered as bytes.  The tokenizer ignores case, and its
    last token of each run of letters carries the mark ``</w>``.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}

    def _encode_each(self, texts: list[str]) -> list[np.ndarray]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, dtype="<u4") for c in coded]

    def _learn(self, words: set[bytes]) -> None:
        # A stop or comma after a letter is always a token of its own, if lower case leaves the letter one.
        listed = list(words)
        texts = b" ".join(listed).decode().split(" ")
        ended = [w for w, t in zip(listed, texts) if w[-1] in b".," and t[-2:-1].lower().isalpha()]
        plain = dict(zip(texts, listed))
        for word in ended:
            text = word.decode()
            del plain[text]
            if word[:-1] not in self.known:
                plain[text[:-1]] = word[:-1]
        plain |= {".": b".", ",": b","}
        letters = list(filter(str.isalpha, plain))
        others = list(plain.keys() - set(letters))
        for at in range(0, len(letters), _JOINED_WORDS):
            # Many words in one text are much faster than one by one, and the marks tell them apart again.
            part = letters[at : at + _JOINED_WORDS]
            ids = self._encode_each([" ".join(part)])[0]
            last = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(last) == len(part):
                content = ids.tobytes()
                self.known.update(zip([plain[t] for t in part], [content[a:b] for a, b in zip([0, *last], last)]))
            else:  # lower case can turn a letter into a letter and a sign
                others += part
        self.known.update(zip([plain[t] for t in others], [ids.tobytes() for ids in self._encode_each(others)]))
        self.known.update([(word, self.known[word[:-1]] + self.known[word[-1:]]) for word in ended])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        split = [text.lower().split() for text in texts]
        needed = set(chain.from_iterable(split))
        missing = needed.difference(self.known)
        if len(self.known) + len(missing) > CACHED_WORDS:
            self.known.clear()
            missing = needed
        if missing:
            self._learn(missing)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype="<u4") for words in split]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_token_files(docs: DataFrame, definition: str, end_id: int = END_ID, segment_ids: int = SEGMENT_IDS) -> DataFrame:
    """Encode every text and store the ids in ascending doc_id order, nulls first and ties in a fixed order.

    ``docs`` has doc_id and text; further columns are ignored and null texts count as empty.  ``definition`` is the
    tokenizer's JSON text.  Returns the stored table: part and segment (their order is that of the ids), n_ids,
    doc_ids and doc_ends (the documents of the segment and the end of each one in it), and ids (packed).
    """
    spark = text_batches(docs.sparkSession)
    shared = spark.sparkContext.broadcast(definition)
    order = [F.col("doc_id"), F.xxhash64("text")]
    ranged = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, segment = _encoder(shared.value), 0
        held: list[np.ndarray] = []
        doc_ids: list[int | None] = []
        part, size = 0, 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum([len(ids) for ids in held])
            ids = pack_ids(np.concatenate(held))
            row = {"part": part, "segment": segment, "n_ids": int(ends[-1]), "doc_ids": doc_ids, "doc_ends": ends.tolist(), "ids": ids}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            part = batch.column(2)[0].as_py() if len(batch) else part
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()])):
                held.append(np.append(ids, np.uint32(end_id)))
                doc_ids.append(doc_id)
                size += len(held[-1])
                if size >= segment_ids:
                    yield close()
                    held, doc_ids, size, segment = [], [], 0, segment + 1
        if held:
            yield close()

    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())), ("ids", pa.binary())])
    kinds = "part int, segment int, n_ids long, doc_ids array<long>, doc_ends array<long>, ids binary"
    return stored(ranged.withColumn("part", F.spark_partition_id()).mapInArrow(encode, kinds), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Each document's place and checksum, read back from the files: doc_id, start, n_tokens and ids_crc32."""
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    # Only counts are sorted here; the ids join them by segment.
    starts = (
        files.select("part", "segment", "n_ids").withColumn("inside", inside)
        .join(parts.select("part", before.alias("before")), "part")
        .select("part", "segment", (F.col("before") + F.col("inside")).alias("first"))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, ends, content, first in zip(*[batch.column(c) for c in ("doc_ids", "doc_ends", "ids", "first")]):
                packed, ends, first = PackedIds(content.as_py()), ends.as_py(), first.as_py()
                begins = [0, *ends[:-1]]
                sums = [zlib.crc32(packed.read(a, b).astype("<u4").tobytes()) for a, b in zip(begins, ends)]
                columns = [doc_ids.values, [first + a for a in begins], [b - a for a, b in zip(begins, ends)], sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.join(starts, ["part", "segment"]).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
