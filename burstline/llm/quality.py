"""Text quality by importance resampling.

Two generative models of hashed n-grams are counted from labelled samples: one of target text (good quality)
and one of raw text (not selected by the reviewers). A document's importance weight is the ratio of its
probabilities under the two. Adding Gumbel noise to the log weights and keeping the ``k`` largest draws k
documents without replacement in proportion to their weights. ``k`` is the number of documents that are more
probable as target text than as raw text, so it follows the corpus.

The n-grams are tokens, pairs of neighbouring tokens, and marks for a token that repeats the one before or
the last but one. Tokens are runs of letters, digits or other signs. Noise depends on a seed and the row, so
a rerun selects the same. Null texts and texts without tokens weigh nothing and are never selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.session import prepare
from burstline.llm.text_arrays import mix, text_blocks, with_row_keys, word_hashes

BUCKET_BITS = 14
#: Labelled documents of each kind that the models are counted from, about; they are picked by hash.
SAMPLE_DOCUMENTS = 20000
_COUNTING_PARTITIONS = 16
_KIND = np.full(256, 3, dtype=np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
_DIGIT = 16


def ngram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every n-gram of a block."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = _KIND[data]
    new = np.append(True, kind[1:] != kind[:-1])
    new[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    wordy = kind[starts] > 0
    starts, ends = starts[wordy], ends[wordy]
    tokens = word_hashes(data, starts, ends)
    row = np.searchsorted(bounds, starts, side="right") - 1
    grams, rows = [tokens], [row]
    for back, mark in ((1, 1), (2, 2)):
        near = row[back:] == row[:-back]
        again = near & (tokens[back:] == tokens[:-back])
        if back == 1:
            grams.append(np.where(again, np.uint64(mark), mix(tokens[1:] + mix(tokens[:-1])))[near])
            rows.append(row[1:][near])
        else:
            grams.append(np.full(int(again.sum()), mark, dtype=np.uint64))
            rows.append(row[2:][again])
    return (mix(np.concatenate(grams)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    for batch in batches:
        target = np.array(batch.column("target").to_pylist(), dtype=np.int64)
        for first, _, data, bounds in text_blocks(batch.column("text")):
            buckets, row = ngram_buckets(data, bounds)
            np.add.at(counts, (target[first + row], buckets), 1)
    yield pa.record_batch({"counts": pa.array([counts.tobytes()], pa.binary())})


def learn_ratio(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> np.ndarray:
    """The log ratio of target to raw text per n-gram bucket, from (text, target boolean) rows.

    About ``sample_documents`` of each kind are counted; rows without text or label are ignored.
    """
    prepare(labelled.sparkSession)
    labelled = labelled.where("text is not null and target is not null").select("text", "target")
    parts = labelled.repartition(_COUNTING_PARTITIONS).mapInArrow(_count, "counts binary").collect()
    counts = sum(np.frombuffer(p["counts"], np.int64).reshape(2, -1) for p in parts) + np.zeros((2, 1 << BUCKET_BITS))
    pooled = (counts.sum(axis=0) + 1) / (counts.sum() + counts.shape[1])
    shares = (counts + counts.shape[1] * pooled) / (counts.sum(axis=1, keepdims=True) + counts.shape[1])
    return np.log(shares[1] / shares[0])


def labelled_sample(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(text, target) of about ``sample_documents`` labelled documents of each kind, picked by hash of the id.

    ``labels`` holds doc_id and quality, 1 for target text. The sample has a bounded size, so it is what
    moves to the documents; ids that are null, or labelled both ways, teach nothing.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(F.col("quality") > 0).alias("target"), F.max(F.col("quality") > 0).alias("high")).where("target = high")
    sizes = {r.target: r["count"] for r in known.groupBy("target").count().collect()}
    limit = F.when(F.col("target"), sample_documents / max(sizes.get(True, 0), 1)).otherwise(sample_documents / max(sizes.get(False, 0), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < limit * (1 << 30)).select("doc_id", "target")
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(picked), "doc_id").select("text", "target")


def _kth_largest(scores: DataFrame, k: int) -> int:
    """The k-th largest ``rank`` (a non-negative long), found digit by digit from counts."""
    low = 0
    for shift in range(64 - _DIGIT, -1, -_DIGIT):
        digit = F.shiftright("rank", shift)
        counts = scores.where((F.col("rank") >= low) & (F.shiftright("rank", shift + _DIGIT) == (low >> (shift + _DIGIT)))
                              if shift + _DIGIT < 64 else F.lit(True)).groupBy(digit.alias("digit")).count()
        for value, count in sorted(map(tuple, counts.collect()), reverse=True):  # at most 2**_DIGIT rows
            if k <= count:
                low = value << shift
                break
            k -= count
    return low


def resample_by_quality(documents: DataFrame, ratio: np.ndarray, seed: int = 0) -> DataFrame:
    """(key_a, key_b, doc_id, n_ngrams, log_weight, selected) for every document."""
    prepare(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [np.empty(0, np.int64)], [np.empty(0)]
            for first, last, data, bounds in text_blocks(batch.column("text")):
                buckets, row = ngram_buckets(data, bounds)
                sizes.append(np.bincount(row, minlength=last - first))
                weights.append(np.bincount(row, shared.value[buckets], last - first))
            sizes, weights = np.concatenate(sizes), np.concatenate(weights)
            chance = (mix(batch.column("key_a").to_numpy().view(np.uint64) + np.uint64(seed)) >> np.uint64(11)) * 2.0 ** -53
            noisy = weights - np.log(-np.log(np.clip(chance, 1e-300, 1 - 2.0 ** -53)))
            bits = noisy.view(np.int64)  # as whole numbers that sort like the weights
            rank = (np.where(bits < 0, ~bits.view(np.uint64), bits.view(np.uint64) | np.uint64(1 << 63)) >> np.uint64(1)).view(np.int64)
            yield pa.record_batch({
                "key_a": batch.column("key_a"), "key_b": batch.column("key_b"), "doc_id": batch.column("doc_id"),
                "n_ngrams": pa.array(sizes, pa.int64()), "log_weight": pa.array(weights, pa.float64()),
                "rank": pa.array(np.where(sizes > 0, rank, 0), pa.int64())})

    keyed = with_row_keys(documents)
    scores = keyed.mapInArrow(run, f"key_a long, key_b long, doc_id {keyed.schema['doc_id'].dataType.simpleString()}, "
                                   "n_ngrams long, log_weight double, rank long").checkpoint()
    k = scores.where("log_weight > 0").count()
    least = max(_kth_largest(scores, k), 1) if k else 1 << 62
    return scores.select("key_a", "key_b", "doc_id", "n_ngrams", "log_weight",
                         (F.col("rank") >= least if k else F.lit(False)).alias("selected"))


def select_quality_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents and resample all: see ``resample_by_quality``."""
    return resample_by_quality(documents, learn_ratio(labelled_sample(documents, labels)))
