"""Named jobs over stored tables: each takes (spark, folder) with ``<table>.parquet`` in the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from burstline.llm import (
    bpe, decontamination, language_id, manifest, near_duplicates, personal_data, quality, relational_bpe, secret_scan,
    substring_dedup, suffix_dedup, vector_codes, vector_search,
)

#: The vocabularies that jobs encode with, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def stored(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of their decoded text."""
    return bpe.token_digests(stored(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the words of passages (35 words) that occur more than once."""
    return substring_dedup.passage_digests(stored(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document without the bytes of strings (200 bytes) that occur more than once."""
    return suffix_dedup.byte_digests(stored(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    return language_id.held_out_predictions(stored(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates (two-word shingles, similarity 0.8) that every document belongs to."""
    return near_duplicates.near_duplicate_groups(stored(spark, folder, "documents"), shingle_words=2)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, found by patterns and by how random a string looks."""
    documents = stored(spark, folder, "documents")
    ratios = secret_scan.learn_character_ratio(secret_scan.labelled_strings(documents))
    return secret_scan.secret_digests(documents, ratios)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of the benchmark's items."""
    return decontamination.contamination_digests(stored(spark, folder, "documents"), stored(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document against the labelled good ones, and whether resampling keeps it."""
    return quality.select_quality_documents(stored(spark, folder, "documents"), stored(spark, folder, "labels")).select(
        "doc_id", "n_ngrams", "log_weight", "selected")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses and numbers of persons in every document."""
    return personal_data.personal_data_digests(stored(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest stored vectors of every hundredth one."""
    return vector_search.neighbours_of_every_hundredth(stored(spark, folder, "embeddings"))


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """As ``token_digests``, with the vocabulary for many languages and tokens merged by relational queries."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return relational_bpe.round_trip_digests(stored(spark, folder, "documents"), ranks)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a digest of the whole table, and whether a changed row is noticed."""
    return manifest.tampering_digests(stored(spark, folder, "documents"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored vector as four bytes, with its error."""
    return vector_codes.code_digests(stored(spark, folder, "embeddings"))
