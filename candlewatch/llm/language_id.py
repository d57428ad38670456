"""Language identification by word: every span of a mixed-language text gets its own label.

Each word is scored under every learned language by hashed letter trigrams.  The script of a word narrows the
candidates to languages that were seen in that script.  Viterbi decoding with a penalty for each change of language
then labels the words, so a stray foreign-looking word does not break a span.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from candlewatch.llm.storage import add_columns, neutral_names, text_batches

#: Documents of each language that the model is fitted on, chosen by a hash of their id.
SAMPLE_DOCS = 1000
#: Log-likelihood that a change of language must gain.
SWITCH_PENALTY = 12.0
#: Score of a word whose script a language was never seen in.
OUT_OF_SCRIPT = -1000.0
#: Share of a language's letters that a script needs to count as one of its scripts.
SCRIPT_SHARE = 0.02
UNKNOWN = "und"
_BUCKET_BITS = 16
_SMOOTHING = 0.1
_WORK_CHARS = 1 << 20

#: First code point of each script range; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"),
    (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
    (0x20000, "Han"),
]
_NAMES = sorted({name for _, name in SCRIPTS})
_FIRSTS = np.array([first for first, _ in SCRIPTS])
_SCRIPT_OF_RANGE = np.array([_NAMES.index(name) for _, name in SCRIPTS])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case form if it is a letter, else 0."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x32400):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


@dataclass
class WordFeatures:
    """Trigram bucket of every letter of some texts, and where their words and texts begin."""

    bucket: np.ndarray
    script: np.ndarray
    first_letter: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_bounds: np.ndarray


def word_features(texts: list[str]) -> WordFeatures:
    """Features of each run of letters; ``start`` and ``end`` count characters within the text."""
    lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), dtype="<u4")
    lower = _letters()[codes]
    is_letter = lower != 0
    edge = np.diff(np.concatenate([[False], is_letter, [False]]).astype(np.int8))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    at = np.flatnonzero(is_letter)
    padded = np.concatenate([[0], lower, [0]]).astype(np.uint32)
    mixed = padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1] * np.uint32(0x85EBCA6B) ^ padded[at + 2] * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    bucket = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - _BUCKET_BITS)
    text_starts = np.cumsum(lengths) - lengths
    bounds = np.searchsorted(start, np.append(text_starts, len(codes)))
    offset = np.repeat(text_starts, np.diff(bounds))
    script = _SCRIPT_OF_RANGE[np.searchsorted(_FIRSTS, codes[start], "right") - 1]
    first_letter = np.cumsum(end - start) - (end - start)
    return WordFeatures(bucket, script, first_letter, start - offset, end - offset, bounds)


@dataclass
class LanguageModel:
    """Languages in alphabetical order, log-probability of each trigram bucket, and the scripts of each language."""

    languages: list[str]
    log_prob: np.ndarray
    allowed: np.ndarray

    def word_scores(self, features: WordFeatures) -> np.ndarray:
        """Score of every word (rows) under every language (columns)."""
        scores = np.zeros((len(features.start), len(self.languages)))
        if len(features.start):
            for k in range(len(self.languages)):
                scores[:, k] = np.add.reduceat(self.log_prob[k][features.bucket], features.first_letter)
            outside = ~self.allowed[features.script]
            # A script that no language was learned in tells nothing about the language.
            scores[outside & ~outside.all(axis=1, keepdims=True)] = OUT_OF_SCRIPT
        return scores


def best_labels(scores: np.ndarray, penalty: float, bounds: Sequence[int] | None = None) -> np.ndarray:
    """Viterbi path: the label of each word that maximises the sum of scores less ``penalty`` for each change.

    ``bounds`` are the ends of several texts, which are decoded side by side: word t of all texts is one step.
    """
    bounds = np.array([0, len(scores)] if bounds is None else bounds)
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    start, sizes = bounds[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")  # texts that have a word t
    back, stay = np.empty(scores.shape, dtype=np.int32), np.arange(scores.shape[1], dtype=np.int32)
    value = np.full((len(sizes), scores.shape[1]), -np.inf)
    for t, n in enumerate(active):
        at = start[:n] + t
        if t == 0:
            value[:n] = scores[at]
            continue
        before = value[:n]
        top = before.argmax(axis=1)
        changed = before[np.arange(n), top][:, None] - penalty
        back[at] = np.where(changed > before, top[:, None], stay)
        value[:n] = np.maximum(before, changed) + scores[at]
    path, label = np.empty(len(scores), dtype=np.int64), value.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        path[start[:n] + t] = label[:n]
        if t:
            label[:n] = back[start[:n] + t, label[:n]]
    return path


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit on about ``sample_docs`` rows (doc_id, text, lang) of each language, or all if it has fewer.

    Rows with a null text or lang are left out.

    Tasks count trigram buckets, so what reaches the driver is bounded by languages times buckets.
    """
    text_batches(labelled.sparkSession)
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    # Each id has its place between 0 and 1, so texts are chosen where they lie and none is moved.  The table of
    # sizes has one row for each language.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) / (1 << 31)
    sample = known.join(F.broadcast(sizes), "lang").where(place * F.col("n") < sample_docs).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                features = word_features(texts)
                counts = np.bincount(features.bucket, minlength=1 << _BUCKET_BITS)
                scripts = np.bincount(features.script, weights=features.end - features.start, minlength=len(_NAMES))
                counts = np.concatenate([counts, scripts.astype(np.int64)])
                used = np.flatnonzero(counts)
                columns = [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "bucket", "n"])

    totals = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    table = np.zeros((len(languages), (1 << _BUCKET_BITS) + len(_NAMES)))
    table[np.searchsorted(languages, totals["lang"]), totals["bucket"]] = totals["n"]
    counts, scripts = table[:, : 1 << _BUCKET_BITS] + _SMOOTHING, table[:, 1 << _BUCKET_BITS :]
    allowed = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32), allowed.T.copy())


LABELS = StructType([
    StructField("lang_pred", StringType()),
    StructField("score", DoubleType()),
    StructField("spans", ArrayType(StructType([
        StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("lang", StringType()),
    ]))),
])


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float) -> list[tuple[str, float, list[dict]]]:
    """(main language, share of the letters in it, labelled spans) of each text."""
    features = word_features([t or "" for t in texts])
    labels_of = best_labels(model.word_scores(features), penalty, features.text_bounds) if model.languages else None
    out = []
    for a, b in zip(features.text_bounds, features.text_bounds[1:]):
        if a == b or labels_of is None:
            out.append((UNKNOWN, 0.0, []))
            continue
        labels, start, end = labels_of[a:b], features.start[a:b], features.end[a:b]
        letters = np.bincount(labels, weights=end - start)
        main = int(letters.argmax())
        head = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
        tail = np.append(head[1:], len(labels)) - 1
        spans = [{"start": int(start[i]), "end": int(end[j]), "lang": model.languages[labels[i]]} for i, j in zip(head, tail)]
        out.append((model.languages[main], float(letters[main] / letters.sum()), spans))
    return out


def with_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with lang_pred, score and spans, from the whole text alone.

    lang_pred is the language of most letters, ties to the first in the alphabet, and score its share of them.  Columns
    of ``docs`` with these names are replaced.  ``spans`` gives the character range and
    language of each labelled span in order.  A text that is null or has no letter gets ``und``, score 0 and no spans.
    """
    shared = text_batches(docs.sparkSession).sparkContext.broadcast(model)

    def make(values: list[bytes | None]) -> list[pa.Array]:
        texts = [None if v is None else v.decode() for v in values]
        rows, held, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= _WORK_CHARS:
                rows += label_texts(held, shared.value, penalty)
                held, size = [], 0
        rows += label_texts(held, shared.value, penalty) if held else []
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
        return [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.string(), pa.float64(), span))]

    return add_columns(docs, "text", LABELS, make)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of the fit: a third of all ids, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Fit on the documents that are not held out and predict all: doc_id, held_out, lang_pred, score, n_spans."""
    model = fit(docs.where(~is_held_out()))
    return with_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def keep_languages(docs: DataFrame, languages: Collection[str] | None = None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang) that are mainly in one of ``languages``, by default in any learned one.

    Texts that are null or hold no letter go.  A null ``lang`` becomes the language found; other columns stay as they are.
    """
    plain = neutral_names(docs, "text", "lang")
    labelled = with_languages(plain, fit(docs.where(~is_held_out())))
    found = F.col("lang_pred")
    wanted = found != UNKNOWN if languages is None else found.isin(*languages)
    named = labelled.where(wanted).withColumn("lang", F.coalesce("lang", found))
    return named.select(*plain.columns).toDF(*docs.columns)
