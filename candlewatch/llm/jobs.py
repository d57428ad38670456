"""The corpus jobs over a folder of tables: each reads whole tables and returns one row for each input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from candlewatch.llm.byte_bpe import encoding_digests, read_ranks
from candlewatch.llm.centroids import centroid_clusters
from candlewatch.llm.decontaminate import contamination_report
from candlewatch.llm.language_id import predicted_languages
from candlewatch.llm.licenses import license_report
from candlewatch.llm.neighbours import nearest_neighbours
from candlewatch.llm.repeated_bytes import repeat_report
from candlewatch.llm.simhash import simhash_components
from candlewatch.llm.token_counts import read_vocabulary, with_token_counts
from candlewatch.llm.token_file import read_token_files, write_token_files
from candlewatch.llm.vector_codes import vector_codes
from candlewatch.llm.warc import archive_index, write_archive
from candlewatch.sources.tables import read_table

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return predicted_languages(read_table(spark, tables_dir, "documents"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur elsewhere are removed."""
    return repeat_report(read_table(spark, tables_dir, "documents"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat ten or more words of a benchmark item."""
    return contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_components(read_table(spark, tables_dir, "documents"))


def document_byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), read_ranks(tokenizer_file(BYTE_BPE_FILE, tokenizer_dir)))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and read back where each document lies in them."""
    with open(tokenizer_file(WORD_BPE_FILE, tokenizer_dir)) as file:
        definition = file.read()
    return read_token_files(write_token_files(read_table(spark, tables_dir, "documents"), definition))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document under the scores of a piece vocabulary."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, read_vocabulary(tokenizer_file(PIECE_FILE, tokenizer_dir))).select("doc_id", "n_tokens")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages and list the records read back from the archive."""
    return archive_index(write_archive(read_table(spark, tables_dir, "pages")))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector compressed to one byte for each of its 16 parts."""
    return vector_codes(read_table(spark, tables_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster around 16 centroids."""
    return centroid_clusters(read_table(spark, tables_dir, "embeddings"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_report(read_table(spark, tables_dir, "documents"))
