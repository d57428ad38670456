"""Benchmark decontamination: find every verbatim match of test items in training documents.

Each batch of documents is a shard with its own word suffix array.  Every suffix of every test item is located in
it by binary search; matching suffixes that follow each other on one diagonal form one longest match, reported with
its place in the document and in the item.  Only suffixes made of words that occur in the items can match, so the
array leaves out all others.

The items are indexed in blocks of bounded size.  Each block is broadcast and the documents pass through one step
for each block, so the benchmark may grow without any task or the driver holding all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from candlewatch.llm.storage import add_columns, free_name, text_batches

#: Words of a window; an item with fewer words is one window.
WINDOW_WORDS = 10
#: Words of test items in one broadcast block.
BLOCK_WORDS = 1_000_000
#: Stands for a null item_id inside a block.
NO_ITEM = -(1 << 63)
#: A match: the item, its first word there and in the document, and its number of words.
MATCH = StructType([StructField(name, LongType()) for name in ("item_id", "item_word", "word", "n_words")])

_TABLE = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or b"").translate(_TABLE).split()


@dataclass
class ItemBlock:
    """Suffixes of a block of test items; ``low`` and ``high`` bound the shard suffixes that match each one."""

    vocabulary: dict[bytes, int]
    low: np.ndarray
    high: np.ndarray
    item: np.ndarray
    place: np.ndarray
    width: np.ndarray


def index_items(items: list[tuple[int | None, list[bytes]]], window: int) -> ItemBlock:
    vocabulary: dict[bytes, int] = {}
    low, high = [np.empty((0, window), dtype=np.uint32)], [np.empty((0, window), dtype=np.uint32)]
    item, place, width = ([np.empty(0, dtype=np.int64)] for _ in range(3))
    for item_id, tokens in items:
        ids = np.array([vocabulary.setdefault(t, len(vocabulary) + 1) for t in tokens], dtype=np.uint32)
        size = min(window, len(ids))
        windows = np.lib.stride_tricks.sliding_window_view(ids, size)
        spare = ((0, 0), (0, window - size))
        low.append(np.pad(windows, spare))
        high.append(np.pad(windows, spare, constant_values=0xFFFFFFFF))
        item.append(np.full(len(windows), NO_ITEM if item_id is None else item_id, dtype=np.int64))
        place.append(np.arange(len(windows)))
        width.append(np.full(len(windows), size))
    joined = [_keys(np.concatenate(x)) for x in (low, high)] + [np.concatenate(x) for x in (item, place, width)]
    return ItemBlock(vocabulary, *joined)


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word ids as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows, dtype=">u4").view(f"S{4 * rows.shape[1]}").ravel()


def item_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[ItemBlock]:
    """Index the items block by block, in one empty block if there are none; the driver holds one block at a time."""
    held, size, is_first = [], 0, True
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        if tokens := words((text or "").encode()):
            held.append((item_id, tokens))
            size += len(tokens)
        if size >= block_words:
            yield index_items(held, window)
            held, size, is_first = [], 0, False
    if held or is_first:
        yield index_items(held, window)


def shard_matches(documents: list[list[bytes]], block: ItemBlock, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Longest matches in a shard: the document's position in the shard, and (item, item word, document word, words)."""
    known = block.vocabulary.get
    ends = np.cumsum([len(d) + 1 for d in documents])
    ids = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint32)
    at = 0
    for tokens in documents:
        ids[at : at + len(tokens)] = [known(t, 0) for t in tokens]
        at += len(tokens) + 1
    gaps = np.flatnonzero(ids == 0)
    run = np.diff(np.append(-1, gaps)) - 1  # known words before each gap
    shortest = int(block.width.min(initial=window))
    room = np.concatenate([np.arange(r, -1, -1) for r in run[run >= shortest]] or [np.empty(0, dtype=np.int64)])
    start = np.repeat(gaps[run >= shortest], run[run >= shortest] + 1) - room
    start, room = start[room >= shortest], room[room >= shortest]
    if not len(start):
        return np.empty(0, dtype=np.int64), np.empty((0, 4), dtype=np.int64)
    columns = np.arange(window)
    padded = np.append(ids, np.zeros(window, dtype=np.uint32))
    suffixes = _keys(np.where(columns < room[:, None], padded[start[:, None] + columns], 0))
    order = np.argsort(suffixes, kind="stable")
    array = suffixes[order]
    first = np.searchsorted(array, block.low, "left")
    found = np.searchsorted(array, block.high, "right") - first
    test = np.repeat(np.arange(len(first)), found)
    rank = np.arange(len(test)) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)
    word, item, place = start[order[rank]], block.item[test], block.place[test]
    by_diagonal = np.lexsort((word, word - place, item))
    test, word, item, place = test[by_diagonal], word[by_diagonal], item[by_diagonal], place[by_diagonal]
    goes_on = (item[1:] == item[:-1]) & (word[1:] == word[:-1] + 1) & (place[1:] == place[:-1] + 1)
    head = np.flatnonzero(np.append(True, ~goes_on)[: len(word)])
    length = np.diff(np.append(head, len(word))) - 1 + block.width[test[head]]
    document = np.searchsorted(ends, word[head], "right")
    inside = word[head] - np.append(0, ends)[document]
    return document, np.stack([item[head], place[head], inside, length], axis=1)


def match_lists(document: np.ndarray, rows: np.ndarray, size: int) -> pa.Array:
    """The matches of each of ``size`` documents, from what ``shard_matches`` returned."""
    order = np.argsort(document, kind="stable")
    bounds = np.searchsorted(document[order], np.arange(size + 1)).astype(np.int32)
    item, *places = np.ascontiguousarray(rows[order].T)
    columns = [pa.array(item, mask=item == NO_ITEM), *map(pa.array, places)]
    return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(columns, names=MATCH.names))


def with_matches(
    docs: DataFrame, benchmark: DataFrame, column: str, count: str, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with ``column``, the longest matches of each text as an array of ``MATCH``, and ``count``, its number of words."""
    spark = text_batches(docs.sparkSession)
    docs = docs.withColumn(column, F.array().cast(ArrayType(MATCH)))
    for block in item_blocks(benchmark, window, block_words):
        shared = spark.sparkContext.broadcast(block)
        found = free_name(docs.columns, "block_matches")

        def search(texts: list[bytes | None], shared=shared) -> list[pa.Array]:
            split = [words(t) for t in texts]
            return [match_lists(*shard_matches(split, shared.value, window), len(texts)), pa.array(map(len, split), pa.int64())]

        added = StructType([StructField(found, ArrayType(MATCH)), StructField(count, LongType())])
        docs = add_columns(docs, "text", added, search)
        docs = docs.withColumn(column, F.concat(F.col(column), F.col(found))).drop(found)
    return docs


def covered_words(matches: Column) -> Column:
    """Number of document words inside at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("start"), (m["word"] + m["n_words"]).alias("end"))))
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans,
        F.struct(zero.alias("end"), zero.alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            (seen["n"] + F.greatest(zero, span["end"] - F.greatest(span["start"], seen["end"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How far each document repeats test items.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text; further columns are ignored.  Returns one row
    for each input row: doc_id, n_words, n_hit (words inside an occurrence of a window), n_items (items with such
    windows), items_sha256 (of their ids, sorted as strings and joined by commas) and contaminated.  Null texts and
    texts without words have no hits; repeated items count once for each item_id.  Words of an item without an id
    count as hits, but it is not listed.
    """
    items = F.array_distinct(F.array_compact(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return (
        with_matches(docs.select("doc_id", "text"), benchmark, "matches", "n_words", window, block_words)
        .select("doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"), F.array_sort(items).alias("items"))
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any test item, with their columns unchanged."""
    column, count = free_name(docs.columns, "matches"), free_name(docs.columns, "n_words")
    return with_matches(docs, benchmark, column, count, window).where(F.size(column) == 0).select(*[f"`{c}`" for c in docs.columns])
