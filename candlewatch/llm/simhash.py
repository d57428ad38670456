"""Near-duplicate documents by SimHash fingerprints compared in bit slices.

A fingerprint has 64 bits, one majority vote for each bit over the XXH64 hashes of a
document's word shingles.  Two documents are linked if their fingerprints differ in at
most ``radius`` bits, and the connected components of the links are the groups.

Candidates come from exact matches on parts of the fingerprint: cut into ``radius + 2``
blocks, two fingerprints within the radius agree on at least two whole blocks, so one of
the tables keyed by a pair of blocks brings them together.  Inside a bucket the
fingerprints are stored as bit planes (plane b holds bit b of 64 rows in one machine
word).  XOR with a shifted plane compares 64 pairs at once, bitwise carry-save counters
add up the distances, and words whose pairs are all past the radius are dropped.

Every task returns a spanning forest of the links it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from candlewatch.llm.components import connected_components
from candlewatch.llm.storage import add_columns, stored, text_batches

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BITS = 64
#: Fingerprints of one bucket that one task compares with each other; larger buckets are split into pairs of parts.
BUCKET_ROWS = 8192
_VOTE_ROWS = 1 << 14
_WORK_ROWS = 1 << 17
_PAIRS = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a UTF-8 text; zero for a null text or one without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    last = ends[min(shingle_words, len(words)) - 1 :]
    hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, last)), dtype=">u8", count=len(last))
    votes = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), _VOTE_ROWS):
        part = hashes[at : at + _VOTE_ROWS]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``fp``: the fingerprint of each whole text as a signed long."""

    def make(texts: list[bytes | None]) -> list[pa.Array]:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return [pa.array(prints.view(np.int64))]

    text_batches(docs.sparkSession)
    return add_columns(docs, text, StructType([StructField("fp", LongType())]), make)


def bit_planes(prints: np.ndarray, spare_words: int) -> np.ndarray:
    """Plane b holds bit b of every fingerprint, 64 rows to a word, followed by ``spare_words`` empty words."""
    words = -(-len(prints) // 64)
    bits = np.zeros((words * 64, BITS), dtype=np.uint8)
    bits[: len(prints)] = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    return np.hstack([planes, np.zeros((BITS, spare_words), dtype=np.uint64)])


def near_pairs(prints: np.ndarray, bucket: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all pairs within one bucket that differ in at most ``radius`` bits.

    ``bucket`` numbers the bucket of each row; equal numbers are adjacent.  One step compares
    every row with the row ``gap`` places on.
    """
    n = len(prints)
    if n < 2:
        return
    last = np.flatnonzero(np.append(bucket[1:] != bucket[:-1], True))
    room = last[np.searchsorted(last, np.arange(n))] - np.arange(n)
    longest = int(room.max())
    planes = bit_planes(prints, longest // 64 + 2)
    lanes = np.zeros((-(-n // 64), 64), dtype=np.int64)
    lanes.reshape(-1)[:n] = room
    reach = lanes.max(axis=1)
    levels = radius.bit_length()
    start = (1 << levels) - 1 - radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for gap in range(1, longest + 1):
        words = np.flatnonzero(reach >= gap)
        open_pairs = np.packbits(lanes[words] >= gap, axis=1, bitorder="little").view("<u8").ravel()
        skip, shift = divmod(gap, 64)
        # Counters start so that the one past the radius carries out of the top level.
        counters = [np.full(len(words), full if start >> k & 1 else 0, dtype=np.uint64) for k in range(levels)]
        for b in range(BITS):
            plane = planes[b]
            other = plane[words + skip]
            if shift:
                other = other >> np.uint64(shift) | plane[words + skip + 1] << np.uint64(64 - shift)
            carry = plane[words] ^ other
            for k in range(levels):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            open_pairs &= ~carry
            if b % 8 == 7:
                live = open_pairs != 0
                if not live.all():
                    words, open_pairs = words[live], open_pairs[live]
                    counters = [c[live] for c in counters]
                    if not len(words):
                        break
        if len(words):
            word, lane = np.nonzero(np.unpackbits(open_pairs.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            first = words[word] * 64 + lane
            yield first, first + gap


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Roots after joining the trees of each pair (a, b); the smallest position is a tree's root."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root = up


def forest(prints: np.ndarray, bucket: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, root fingerprint) that connect what the near pairs connect."""
    root, held, size = np.arange(len(prints)), [], 0
    for pair in near_pairs(prints, bucket, radius):
        held.append(pair)
        size += len(pair[0])
        if size >= _PAIRS:
            root, held, size = join_roots(root, *map(np.concatenate, zip(*held))), [], 0
    if held:
        root = join_roots(root, *map(np.concatenate, zip(*held)))
    child = np.flatnonzero(root != np.arange(len(root)))
    return prints[child], prints[root[child]]


def block_masks(radius: int) -> list[int]:
    """Signed masks of every pair among ``radius + 2`` blocks of the 64 bits."""
    edges = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in (a | b for a, b in combinations(blocks, 2))]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``fp`` that connect all pairs within ``radius`` bits."""
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(radius)])
    keyed = prints.select("fp", F.posexplode(masks).alias("table", "mask")).select(
        "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp"
    )
    # A bucket beyond bucket_rows is cut into parts, and every pair of parts meets in a group of its own.
    large = (
        keyed.groupBy("table", "key").count().where(F.col("count") > bucket_rows)
        .select("table", "key", F.ceil(F.col("count") / (bucket_rows // 2)).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    grouped = (
        keyed.join(large, ["table", "key"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("table", "key", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "fp")
    )
    group = ["table", "key", "p", "q"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(prints: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
            a, b = forest(prints.view(np.uint64), bucket, radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        rest = np.empty((5, 0), dtype=np.int64)
        for batch in batches:
            rows = np.vstack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rest = np.hstack([rest, rows])
            if rest.shape[1] < _WORK_ROWS:
                continue
            new = np.append(True, (rest[:4, 1:] != rest[:4, :-1]).any(axis=0))
            cut = int(np.flatnonzero(new)[-1])  # the last group may go on in the next batch
            yield result(rest[4, :cut].copy(), np.cumsum(new)[:cut])
            rest = rest[:, cut:]
        if rest.shape[1]:
            new = np.append(True, (rest[:4, 1:] != rest[:4, :-1]).any(axis=0))
            yield result(rest[4].copy(), np.cumsum(new))

    return grouped.repartition(*group).sortWithinPartitions(*group).mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """The group of each distinct fingerprint, from rows (doc_id, fp).

    Returns (fp, group_fp, component_id).  ``group_fp`` is the same for all fingerprints of a group and
    ``component_id`` is the smallest doc_id in it (null only if all its doc_ids are null).
    """
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    links = stored(fingerprint_links(nodes.select("fp"), radius), "simhash-links")
    roots = connected_components(links).withColumnsRenamed({"node": "fp", "root": "group_fp"})
    placed = nodes.join(roots, "fp", "left").withColumn("group_fp", F.coalesce("group_fp", "fp"))
    placed = stored(placed, "simhash-groups")
    firsts = placed.groupBy("group_fp").agg(F.min("first_id").alias("component_id"))
    return placed.join(firsts, "group_fp").select("fp", "group_fp", "component_id")


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and near-duplicate component of every document.

    ``docs`` has doc_id and text; further columns are ignored.  Returns one row for each input row:
    doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.
    Null and wordless texts have fingerprint zero and are linked like any other; repeated rows share a component.
    """
    prints = stored(with_fingerprints(docs.select("doc_id", "text"), "text", shingle_words).select("doc_id", "fp"), "simhash-prints")
    groups = near_duplicate_groups(prints, radius)
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id, ties to the smallest text."""
    columns = docs.columns
    prints = with_fingerprints(docs.select("doc_id", "text"), "text", shingle_words)
    small = stored(prints.select("doc_id", "fp", F.xxhash64("text").alias("text_key")), "simhash-prints")
    groups = near_duplicate_groups(small.select("doc_id", "fp"), radius)
    first = (
        small.join(groups, "fp").groupBy("group_fp")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("row"))
        .select(F.col("row.doc_id").alias("doc_id"), F.col("row.text_key").alias("text_key"))
    )
    keep = first.select(F.col("doc_id").alias("keep_id"), F.col("text_key").alias("keep_key"))
    matched = docs.join(keep, docs["doc_id"].eqNullSafe(keep["keep_id"]) & (F.xxhash64(docs["text"]) == keep["keep_key"]), "left_semi")
    # Repeated rows of the document that stays are still there: one of them is enough.
    return matched.dropDuplicates(["doc_id", "text"]).select(*[f"`{c}`" for c in columns])
