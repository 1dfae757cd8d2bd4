"""Prepare a training corpus: five stages over the documents table, each written and read by the next.

``run`` applies them in order. A stage takes (spark, docs, folder), where ``folder`` holds the other stored
tables, and works on every row of ``docs``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burstline.config import output_root
from burstline.llm import bpe, decontamination, near_duplicates, quality, secret_scan
from burstline.llm.jobs import TOKENIZER_FILE, stored

_KEYS = ("row_key_a", "row_key_b")


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with the two hashes that name a row by id and text, next to all their columns."""
    text = F.col("text").cast("string")
    return docs.select("*", F.xxhash64("doc_id", text).alias(_KEYS[0]), F.xxhash64(F.lit(1), text, "doc_id").alias(_KEYS[1]))


def _keep(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents whose (key_a, key_b) are in ``decided``."""
    keys = decided.select(F.col("key_a").alias(_KEYS[0]), F.col("key_b").alias(_KEYS[1])).distinct()
    return _keyed(docs).join(keys, list(_KEYS), "left_semi").select(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling rejects, by the labelled documents' quality."""
    return _keep(docs, quality.select_quality_documents(docs, stored(spark, folder, "labels")).where("selected"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates (five-word shingles).

    The key in the id keeps apart rows that share an id. Of rows with equal id and text one stays.
    """
    keyed = _keyed(docs)
    named = keyed.select(F.struct("doc_id", *_KEYS).alias("doc_id"), "text")
    kept = near_duplicates.near_duplicate_groups(named).where("kept").select(
        F.col(f"doc_id.{_KEYS[0]}").alias(_KEYS[0]), F.col(f"doc_id.{_KEYS[1]}").alias(_KEYS[1]))
    return keyed.join(kept, list(_KEYS), "left_semi").dropDuplicates(list(_KEYS)).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_benchmark_passages(docs, stored(spark, folder, "benchmark"))
    return _keep(docs, found.where(f"not ({decontamination.CONTAMINATED})"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; every document stays. ``n_chars`` follows the new text."""
    ratios = secret_scan.learn_character_ratio(secret_scan.labelled_strings(docs))
    cleaned = secret_scan.with_redacted_text(docs, ratios)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, tokens) of every document left."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("keep_quality", keep_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("redact_secrets", redact_secrets),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; each stage's result is a Parquet table under the output folder."""
    docs, target = stored(spark, folder, "documents"), f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
