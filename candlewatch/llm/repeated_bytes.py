"""Exact removal of repeated byte strings by a distributed merge sort of suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the corpus.  Sorting every
suffix of the corpus would move each byte hundreds of times, so the sort takes *anchored* suffixes: in each window of
``length`` bytes the 32-byte gram with the smallest hash is its anchor.  Equal windows have equal anchors at the same
place, and neighbouring windows mostly share theirs.

1. Count the anchors' grams.  An anchor whose gram occurs once cannot lie in a repeated window.
2. Each task sorts the suffixes at its remaining anchors, with the bytes before the anchor behind them, into one run
   for each shard.  Runs are front-coded: each key holds only what differs from the key before it.
3. A shard merges its runs with a loser tree that knows how long a prefix each key shares with the last winner, so
   known prefixes are never compared again.  Equal keys end up side by side and are settled at once; the windows of
   the distinct keys are compared by 128-bit hashes.
4. A gram of very many anchors is dealt over several shards.  Windows that were found in only one of them meet in a
   second exchange of hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from candlewatch.llm.storage import neutral_names, stored, text_batches

LENGTH = 200
GRAM = 32
#: Anchored suffixes of one shard, and the number from which a single gram is dealt over several shards.
SHARD_ROWS = 50_000
#: Anchored suffixes that a task sorts into runs at a time.
RUN_ROWS = 50_000
_PIECE = 1 << 20
_HASH_ROWS = 1024

_RANDOM = np.random.default_rng(20)
_BYTES = _RANDOM.integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEPS = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def rolling_hash(data: np.ndarray, length: int, kind: int = 0) -> np.ndarray:
    """64-bit hash of every ``length`` consecutive bytes along the last axis; ``kind`` 0 and 1 are independent."""
    count = data.shape[-1] - length + 1
    power, size, done, total = _BYTES[kind][data], 1, 0, None
    while done < length:
        if length & size:
            part = power[..., done : done + count]
            total = part if total is None else total * _STEPS[40] + part
            done += size
        if done < length:
            power = power[..., :-size] * _STEPS[size.bit_length()] + power[..., size:]
            size *= 2
    total = total ^ (total >> np.uint64(31))
    total = total * _STEPS[41]
    return total ^ (total >> np.uint64(29))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of a text as (position, first window, last window, gram hash); each owns a range of window starts."""
    found = []
    for at in range(0, len(data) - length + 1, _PIECE):
        piece = data[at : at + _PIECE + length - 1]
        grams = rolling_hash(piece, GRAM)
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        low = (grams & ~np.uint64(0x1FFFFF)) | np.arange(len(grams), dtype=np.uint64)
        span, size = length - GRAM + 1, 1
        while size * 2 <= span:
            low = np.minimum(low[:-size], low[size:])
            size *= 2
        if size < span:
            low = np.minimum(low[: size - span], low[span - size :])
        owner = (low & np.uint64(0x1FFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        last = np.append(first[1:], len(owner)) - 1
        found.append((owner[first] + at, first + at, last + at, grams[owner[first]]))
    if not found:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two keys of equal length that agree on the first ``known`` bytes."""
    size = 8
    while known < len(a):
        x, y = a[known : known + size], b[known : known + size]
        if x != y:
            return known + len(x) - ((int.from_bytes(x, "big") ^ int.from_bytes(y, "big")).bit_length() + 7) // 8
        known += len(x)
        size *= 2
    return known


def merge_runs(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs of equally long keys.

    ``shared`` holds each key's common prefix with the key before it in its run.  Returns the run and the position of
    every key in merged order, and its common prefix with the key before it there.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    place = [0] * width
    key = [run[0] if run else b"" for run in runs] + [b""] * (width - len(runs))
    known = [0 if run else -1 for run in runs] + [-1] * (width - len(runs))  # -1: the run is used up

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser keeps its common prefix with the winner."""
        x, y = known[a], known[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        agree = common_prefix(key[a], key[b], x)
        if agree == len(key[a]) or key[a][agree] < key[b][agree]:
            known[b] = agree
            return a, b
        known[a] = agree
        return b, a

    losers = [0] * width
    level = list(range(width))
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half : 2 * half] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner, out_run, out_place, out_shared = level[0], [], [], []
    while known[winner] >= 0:
        at = place[winner]
        out_run.append(winner)
        out_place.append(at)
        out_shared.append(known[winner])
        place[winner] = at = at + 1
        if at < len(runs[winner]):
            key[winner], known[winner] = runs[winner][at], shared[winner][at]
        else:
            known[winner] = -1
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return out_run, out_place, out_shared


def front_code(keys: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Common prefix of each row with the row before it, and the bytes behind these prefixes."""
    differs = keys[1:] != keys[:-1]
    shared = np.append(0, np.where(differs.any(axis=1), differs.argmax(axis=1), keys.shape[1])).astype("<u2")
    return shared, keys[np.arange(keys.shape[1]) >= shared[:, None]].tobytes()


def front_decode(shared: np.ndarray, rest: bytes, width: int) -> np.ndarray:
    """The rows that ``front_code`` was given."""
    own = np.arange(width) >= shared[:, None]
    keys = np.zeros(own.shape, dtype=np.uint8)
    keys[own] = np.frombuffer(rest, dtype=np.uint8)
    source = np.maximum.accumulate(np.where(own, np.arange(len(own), dtype=np.int32)[:, None], 0), axis=0)
    return np.take_along_axis(keys, source, axis=0)


def _windows(length: int, keys: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, bytes before the anchor and two hashes of each window of the keys; it has ``after`` to ``before`` of them."""
    reach = length - GRAM
    out = []
    for at in range(0, len(keys), _HASH_ROWS):
        part = keys[at : at + _HASH_ROWS, 8:]
        text = np.hstack([part[:, length:][:, ::-1], part[:, :length]])
        lead = reach - np.arange(reach + 1)
        row, start = np.nonzero((lead <= before[at : at + _HASH_ROWS, None]) & (lead >= after[at : at + _HASH_ROWS, None]))
        out.append((row + at, reach - start, *[rolling_hash(text, length, k)[row, start] for k in (0, 1)]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _ranges(row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last of each run of consecutive window starts."""
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    head = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[: len(row)])
    return row[head], start[head], start[np.append(head[1:], len(row))[: len(head)] - 1]


_OUT = "doc_id long, text_key long, first long, last long, hash_a long, hash_b long"


def _out(doc_id, text_key, first, last, hash_a=None, hash_b=None) -> pa.Table:
    size = len(first)
    columns = [pa.nulls(size, pa.int64()) if c is None else pa.array(c, pa.int64()) for c in (doc_id, text_key, first, last, hash_a, hash_b)]
    return pa.table(columns, names=["doc_id", "text_key", "first", "last", "hash_a", "hash_b"])


def settle_shard(table: pa.Table, length: int) -> pa.Table:
    """Ranges of repeated windows in one shard, from its runs.

    Windows of grams that are dealt over several shards also come with their hashes: one row without a document for
    each repeated window, and one with its document for each window that was found only once here.
    """
    width = 8 + length + length - GRAM
    unpack = zstandard.ZstdDecompressor().decompress
    settled = np.concatenate([np.frombuffer(unpack(v.as_py()), dtype="<i8").reshape(4, -1).T for v in table["settled"]])
    keys, facts, lists, prefixes = [], [], [], []
    for shared, rest, fact in zip(*[table[c].to_pylist() for c in ("shared", "rest", "facts")]):
        shared = np.frombuffer(unpack(shared), dtype="<u2")
        if len(shared):
            keys.append(front_decode(shared, unpack(rest), width))
            facts.append(np.frombuffer(unpack(fact), dtype="<i8").reshape(7, -1).T)
            raw = keys[-1].tobytes()
            lists.append([raw[i : i + width] for i in range(0, len(raw), width)])
            prefixes.append(shared.tolist())
    results = [_out(*settled.T)]
    if keys:
        run, place, shared = map(np.array, merge_runs(lists, prefixes))
        del lists
        order = np.cumsum([0, *map(len, keys)])[run] + place
        facts = np.concatenate(facts)[order]
        doc_id, text_key, anchor, before, after, repeated, dealt = facts.T
        # Rows with the same key and the same windows are one class: all windows of a class of two are repeated.
        new = np.append(True, (shared[1:] < width) | (before[1:] != before[:-1]) | (after[1:] != after[:-1]))
        group = np.cumsum(new) - 1
        several = np.bincount(group, weights=1 + repeated) > 1
        head = np.flatnonzero(new)
        row, lead, hash_a, hash_b = _windows(length, np.concatenate(keys)[order[head]], before[head], after[head])
        del keys
        by_hash = np.lexsort((hash_b, hash_a))
        a, b = hash_a[by_hash], hash_b[by_hash]
        first = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))
        same = np.cumsum(first) - 1
        twice = np.bincount(same, weights=1 + several[row[by_hash]]) > 1
        found = np.empty(len(row), dtype=bool)
        found[by_hash] = twice[same]
        at, low, high = _ranges(row[found], -lead[found])
        # Every member of a class gets the ranges of its representative.
        members = np.bincount(group, minlength=len(head))
        copies = members[at]
        member = np.repeat(head[at], copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        results.append(_out(doc_id[member], text_key[member], anchor[member] + np.repeat(low, copies), anchor[member] + np.repeat(high, copies)))
        hot = dealt[head[row]] == 1
        if hot.any():
            seen = by_hash[first & found[by_hash] & hot[by_hash]]
            results.append(_out(None, None, np.zeros(len(seen)), None, hash_a[seen].view(np.int64), hash_b[seen].view(np.int64)))
            once = np.flatnonzero(hot & ~found)
            owner = head[row[once]]
            start = anchor[owner] - lead[once]
            results.append(_out(doc_id[owner], text_key[owner], start, start, hash_a[once].view(np.int64), hash_b[once].view(np.int64)))
    return pa.concat_tables(results)


def sorted_runs(texts: list[tuple[int, int, bytes, np.ndarray]], length: int) -> Iterator[tuple]:
    """Runs (shard, shared, rest, facts, settled) of some texts.

    A text comes with its id, its key and rows (gram hash, shard, dealt) of the grams that occur more than once.
    """
    reach, held = length - GRAM, []
    for doc_id, text_key, text, grams in texts:
        data = np.frombuffer(text, dtype=np.uint8)
        position, first, last, gram = anchors(data, length)
        grams = grams[np.argsort(grams[:, 0].view(np.uint64))]
        at = np.searchsorted(grams[:, 0].view(np.uint64), gram)
        known = np.flatnonzero(grams[np.minimum(at, len(grams) - 1), 0].view(np.uint64) == gram)
        position, first, last, gram, at = (x[known] for x in (position, first, last, gram, at))
        size = len(known)
        ids = np.broadcast_to(np.array([doc_id, text_key]), (size, 2))
        places = np.stack([position, position - first, position - last], axis=1)
        # The first and the last window together hold all bytes of an anchor's windows.
        ends = [np.array([hashlib.blake2b(text[a : b + length], digest_size=16).digest() for a, b in zip(first.tolist(), last.tolist())], dtype="S16")]
        padded = np.concatenate([np.zeros(reach, np.uint8), data, np.zeros(length, np.uint8)])
        held.append((ids, places, grams[at, 1:], gram, ends[0], padded))
    if not held:
        return
    ids, places, targets, gram, digest = (np.concatenate([h[i] for h in held]) for i in range(5))
    if not len(ids):
        return
    # Equal windows around an anchor: settled here, and one of them speaks for all.
    _, speaker, group, members = np.unique(
        np.rec.fromarrays([digest, places[:, 1], targets[:, 0]]), return_index=True, return_inverse=True, return_counts=True
    )
    repeated = members[group] > 1
    settled = np.hstack([ids, places[:, [0]] - places[:, [1]], places[:, [0]] - places[:, [2]]])[repeated]
    settled_shard = targets[repeated, 0]
    offsets = np.cumsum([0, *[len(h[5]) for h in held]])[:-1]
    owner = np.repeat(offsets, [len(h[0]) for h in held])[speaker]
    everything = np.concatenate([h[5] for h in held])
    position, before, after = places[speaker].T
    at = owner + reach + position
    right = np.arange(length)
    keys = np.empty((len(speaker), 8 + length + reach), dtype=np.uint8)
    keys[:, :8] = gram[speaker].astype(">u8").view(np.uint8).reshape(-1, 8)
    keys[:, 8 : 8 + length] = np.where(right < length - after[:, None], everything[at[:, None] + right], 0)
    left = np.arange(1, reach + 1)
    keys[:, 8 + length :] = np.where(left <= before[:, None], everything[at[:, None] - left], 0)
    facts = np.hstack([ids[speaker], places[speaker], (members > 1)[:, None], targets[speaker, 1:]]).astype("<i8")
    shard = targets[speaker, 0]
    order = np.lexsort((keys.view(f"S{keys.shape[1]}").ravel(), shard))
    keys, facts, shard = keys[order], facts[order], shard[order]
    for target in np.unique(shard):
        a, b = np.searchsorted(shard, [target, target + 1])
        shared, rest = front_code(keys[a:b])
        own = settled[settled_shard == target].astype("<i8")
        parts = shared.tobytes(), rest, facts[a:b].T.tobytes(), own.T.tobytes()  # by column, which packs better
        yield int(target), *map(zstandard.ZstdCompressor(level=3).compress, parts)


def repeated_windows(docs: DataFrame, length: int = LENGTH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Repeated windows of each text as ranges of their first bytes.

    ``docs`` has doc_id, text_key and text, where doc_id and text_key have no nulls and rows that agree on both have
    the same text.  Returns (doc_id, text_key, first, last); ranges may repeat.
    """
    keyed = docs.select("doc_id", "text_key", "text").where(F.octet_length("text") >= length)

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            grams, counts = zip(*[np.unique(anchors(np.frombuffer(t, np.uint8), length)[3], return_counts=True) for t in texts])
            row = pa.array(np.repeat(np.arange(len(grams)), [len(g) for g in grams]))
            columns = [batch.column(0).take(row), batch.column(1).take(row), pa.array(np.concatenate(grams).view(np.int64)), pa.array(np.concatenate(counts))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "gram", "n"])

    grams = stored(keyed.mapInArrow(list_grams, "doc_id long, text_key long, gram long, n long"), "repeats-grams")
    counts = stored(grams.groupBy("gram").agg(F.sum("n").alias("n")).where("n > 1"), "repeats-counts")
    shards = max(1, -(-(counts.agg(F.sum("n")).first()[0] or 0) // shard_rows))
    parts = F.ceil(F.col("n") / shard_rows)
    part = F.pmod(F.xxhash64("doc_id", "text_key"), parts)
    targets = (
        grams.drop("n").join(counts, "gram")
        .select("doc_id", "text_key", F.array("gram", F.pmod(F.xxhash64("gram", part), F.lit(shards)), (parts > 1).cast("long")).alias("target"))
        .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("target")).alias("targets"))
    )

    def make_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(texts: list) -> Iterator[pa.RecordBatch]:
            if rows := list(sorted_runs(texts, length)):
                kinds = [pa.int64(), *[pa.binary()] * 4]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "shared", "rest", "facts", "settled"])

        held, size = [], 0
        for batch in batches:
            texts = batch.column(2).cast(pa.binary()).to_pylist()
            for doc_id, text_key, text, target in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts, batch.column(3)):
                held.append((doc_id, text_key, text, target.values.to_numpy(zero_copy_only=False).reshape(-1, 3)))
                size += len(held[-1][3])
                if size >= RUN_ROWS:
                    yield from result(held)
                    held, size = [], 0
        yield from result(held)

    runs = keyed.join(targets, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "targets").mapInArrow(
        make_runs, "shard long, shared binary, rest binary, facts binary, settled binary"
    )
    found = stored(runs.groupBy("shard").applyInArrow(lambda table: settle_shard(table, length), _OUT), "repeats-found")
    # Each shard brings a window at most once, so two rows mean two shards.
    across = found.where("hash_a is not null").groupBy("hash_a", "hash_b").agg(F.count("*").alias("n")).where("n > 1")
    met = found.where("hash_a is not null and doc_id is not null").join(across, ["hash_a", "hash_b"])
    columns = ["doc_id", "text_key", "first", "last"]
    return found.where("hash_a is null").select(columns).union(met.select(columns))


def removed_spans(ranges: np.ndarray, length: int) -> np.ndarray:
    """Maximal runs of removed bytes (start, end) from ranges of window starts."""
    if not len(ranges):
        return np.empty((0, 2), dtype=np.int64)
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    end = np.maximum.accumulate(ranges[:, 1] + length)
    head = np.flatnonzero(np.append(True, ranges[1:, 0] > end[:-1]))
    return np.stack([ranges[head, 0], end[np.append(head[1:], len(end)) - 1]], axis=1)


def with_kept_bytes(docs: DataFrame, length: int = LENGTH, shard_rows: int = SHARD_ROWS, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_removed`` and ``n_spans``.

    ``docs`` has doc_id and text; other columns pass through, but for those with the three added names.  Null texts
    count as empty.  With ``as_text``, ``kept`` is a string, and a character that the cut leaves incomplete goes too.
    Repeated rows are repeats of each other, so all of their bytes go if there are ``length`` or more.
    """
    text_batches(docs.sparkSession)
    id_key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    keys = docs.select(id_key.alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    spans = (
        repeated_windows(keys, length, shard_rows).groupBy("doc_id", "text_key")
        .agg(F.flatten(F.collect_set(F.array("first", "last"))).alias("repeat_ranges"))
        .withColumnsRenamed({"doc_id": "span_doc_id", "text_key": "span_text_key"})
    )
    joined = docs.drop("repeat_ranges").join(spans, (id_key == F.col("span_doc_id")) & (F.xxhash64(docs["text"]) == F.col("span_text_key")), "left")
    joined = joined.drop("span_doc_id", "span_text_key")
    names = joined.columns
    added = StructType([StructField("kept", StringType() if as_text else BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())])
    schema = StructType([joined.schema[n] for n in names if n.lower() not in {"repeat_ranges", *added.names}] + list(added))
    carried = schema.names[:-3]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, count = [], [], []
            for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("repeat_ranges")):
                text = text or b""
                values = ranges.values.to_numpy(zero_copy_only=False) if ranges.is_valid else np.empty(0, dtype=np.int64)
                spans = removed_spans(values.reshape(-1, 2), length).tolist()
                edges = [0, *[x for span in spans for x in span], len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(text) - len(kept[-1]))
                count.append(len(spans))
            texts = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else None
            columns = [batch.column(n) for n in carried] + [texts if as_text else pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(run, schema)


def repeat_report(docs: DataFrame, length: int = LENGTH, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """What removal does to each document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes."""
    return with_kept_bytes(docs.select("doc_id", "text"), length, shard_rows).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
    )


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with every repeated string cut from its texts, and n_chars (if there is one) counted anew.

    A character that the cut leaves incomplete goes too.  Texts without repeats, null ones included, stay as they are.
    """
    plain = neutral_names(docs, "doc_id", "text", "n_chars")
    cut = with_kept_bytes(plain, length, as_text=True)
    shorter = F.col("n_removed") > 0
    changed = {"text": F.when(shorter, F.col("kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(shorter, F.length("kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.select(*[changed.get(name, F.col(name)).alias(name) for name in plain.columns]).toDF(*docs.columns)
