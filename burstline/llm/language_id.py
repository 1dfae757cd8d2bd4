"""Language identification with error-correcting output codes.

Every language gets a codeword. For each of its bits one binary classifier tells the languages with a 1 from
those with a 0: the log-odds of hashed byte trigrams, averaged over the whole text. Decoding weighs each
bit's logistic loss by how well its classifier did in training and takes the language with the least loss,
so some wrong bits are corrected. A prediction is flagged ambiguous if the runner-up is about as near.

Texts that are null or have no letter are ``und`` with score 0 and ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.session import prepare
from burstline.llm.text_arrays import byte_values, mix, text_blocks

BUCKET_BITS = 15
#: Texts per language that the classifiers learn from, about; they are picked by hash.
TEXTS_PER_LANGUAGE = 5000
UNDETERMINED = "und"
_COUNTING_PARTITIONS = 16
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class LanguageCodes:
    """Codewords (languages x bits, +1 or -1), trigram weights (bits x buckets) and the weight of each bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """[text, language]: weighted logistic loss of the bits' margins against each codeword."""
        loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :])
        return (loss * self.trust).sum(axis=2)


def codewords(count: int) -> np.ndarray:
    """All splits of up to 6 languages; for more, random codewords that lie far apart."""
    if count <= 6:
        splits = np.arange(1, 1 << max(count - 1, 0))
        return np.where((splits[None, :] >> np.arange(count)[:, None]) & 1, 1, -1).astype(np.float32)
    bits, rng = int(np.ceil(10 * np.log2(count))), np.random.default_rng(count)
    tries = (rng.choice([-1, 1], (count, bits)).astype(np.float32) for _ in range(50))
    return min(tries, key=lambda c: (c @ c.T - bits * np.eye(count)).max())


def trigram_buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every letter trigram; runs of other bytes count as one gap."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    letter = _LETTERS[data]
    values = np.where(letter, byte_values(lower=True)[data], np.uint64(1))
    keep = letter | np.append(True, letter[:-1])
    values, row = values[keep], row[keep]
    if len(values) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = mix(values[:-2] + mix(values[1:-1] + mix(values[2:])))
    same = row[:-2] == row[2:]
    return (grams[same] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), row[:-2][same]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for first, _, data, bounds in text_blocks(batch.column("text")):
            buckets, row = trigram_buckets(data, bounds)
            for i in np.unique(row).tolist():
                own = counts.setdefault(languages[first + i], np.zeros(1 << BUCKET_BITS, np.int64))
                own += np.bincount(buckets[row == i], minlength=1 << BUCKET_BITS)
    yield _packed(counts)


def _packed(counts: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch({"lang": pa.array(list(counts), pa.string()),
                            "counts": pa.array([c.tobytes() for c in counts.values()], pa.binary())})


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_py(), np.int64) for c in table.column("counts"))
    return pa.Table.from_batches([_packed({table.column("lang")[0].as_py(): total})])


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageCodes:
    """Fit on (text, lang) rows; rows without text or language are ignored.

    About ``texts_per_language`` texts of each language are used. Only one row of counts per language
    reaches the driver.
    """
    prepare(labelled.sparkSession)
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = labelled.groupBy("lang").count()
    pick = F.pmod(F.xxhash64("text"), F.lit(1 << 30)).cast("double") * F.col("count") < F.lit(texts_per_language << 30)
    sample = labelled.join(F.broadcast(sizes), "lang").where(pick)  # one row per language
    sample = sample.select("lang", "text").repartition(_COUNTING_PARTITIONS)
    kind = "lang string, counts binary"
    rows = sample.mapInArrow(_count, kind).groupBy("lang").applyInArrow(_add_up, kind).collect()
    rows.sort(key=lambda r: r.lang)
    counts = np.array([np.frombuffer(r["counts"], np.int64) for r in rows], np.float64).reshape(len(rows), 1 << BUCKET_BITS)
    share = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True) if len(rows) else counts
    codes = codewords(len(rows))
    weights = np.array([np.log(share[bit > 0].mean(axis=0) / share[bit < 0].mean(axis=0)) for bit in codes.T], np.float32)
    # A bit is trusted as far as its classifier separates the languages' own trigrams.
    margins = share @ weights.T if len(weights) else codes
    trust = np.clip((margins * codes).min(axis=0), 0.05, None) if codes.size else np.ones(codes.shape[1])
    return LanguageCodes([r.lang for r in rows], codes, weights.reshape(codes.shape[1], 1 << BUCKET_BITS), trust / max(trust.sum(), 1e-9))


def identify_languages(documents: DataFrame, model: LanguageCodes) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for every whole text."""
    prepare(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        for batch in batches:
            predicted, scores, unsure = [], [], []
            for first, last, data, bounds in text_blocks(batch.column("text")):
                buckets, row = trigram_buckets(data, bounds)
                size = np.bincount(row, minlength=last - first)
                sums = np.array([np.bincount(row, w[buckets], last - first) for w in codes.weights]).reshape(-1, last - first)
                # Longer texts give surer margins, up to about a hundred trigrams.
                margins = (sums / np.maximum(size, 1) * np.minimum(size, 100)).T
                losses = codes.losses(margins) if codes.languages else np.zeros((last - first, 1))
                chance = np.exp(losses.min(axis=1, keepdims=True) - losses)
                chance /= chance.sum(axis=1, keepdims=True)
                best = chance.argmax(axis=1)
                order = np.sort(np.pad(chance, ((0, 0), (1, 0))), axis=1)
                predicted += [codes.languages[i] if codes.languages else UNDETERMINED for i in best]
                scores += order[:, -1].tolist()
                unsure += (order[:, -2] > 0.5 * order[:, -1]).tolist()
            lettered = np.array(batch.column("lettered").to_pylist(), dtype=bool)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array(np.where(lettered, np.array(predicted, dtype=object), UNDETERMINED), pa.string()),
                "score": pa.array(np.where(lettered, scores, 0.0), pa.float64()),
                "ambiguous": pa.array(~lettered | np.array(unsure, dtype=bool))})

    text = F.col("text").cast("string")
    rows = documents.select("doc_id", text.alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
                                "score double, ambiguous boolean")


def held_out_predictions(documents: DataFrame, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, ambiguous): learn from all folds but one, predict every document.

    The fold is the CRC-32 of the id's text modulo ``folds``; fold 0 is held out. Rows without an id are
    never learned from and count as not held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    model = learn_languages(documents.where(fold != 0))
    return identify_languages(documents, model).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score", "ambiguous")
