"""A training corpus from raw documents: five stages, each written out before the next one reads it.

Texts that are in none of the wanted languages go, then near duplicates, then strings that occur more than once, then
documents that repeat benchmark items.  What is left is encoded for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewatch.llm.byte_bpe import encode_documents, read_ranks
from candlewatch.llm.decontaminate import drop_contaminated
from candlewatch.llm.jobs import BYTE_BPE_FILE, tokenizer_file
from candlewatch.llm.language_id import keep_languages
from candlewatch.llm.repeated_bytes import drop_repeats
from candlewatch.llm.simhash import drop_near_duplicates
from candlewatch.llm.storage import stored
from candlewatch.sources.tables import read_table


#: Languages of the corpus, or None for all that the labelled documents are in.
LANGUAGES: tuple[str, ...] | None = None


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in ``LANGUAGES``, and name the language of those that came without it."""
    return keep_languages(docs, LANGUAGES)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that also occur elsewhere."""
    return drop_repeats(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that repeat no window of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs, read_ranks(tokenizer_file(BYTE_BPE_FILE)))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("repeated-string removal", remove_repeats),
    ("benchmark decontamination", remove_contaminated),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
