"""Compression of vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds over all vectors, in whole numbers, so every run gives the same ones. The
nearest entry is found in a GNAT (geometric near-neighbour access tree): split points divide the entries, and
a table holds the range of distances from every split point to every division. A query's distances to the
split points rule out a division whose entries are all strictly farther away than the best one found. The
bounds are rounded outwards; what is left is compared in whole numbers, with ties to the lower entry.

Vectors stay in their partitions. A round sends only sums and counts for each entry through a shuffle, and its
codebooks (parts * entries * width numbers, whatever the table's size) to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.session import prepare

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
SPLIT_POINTS = 12
LEAF_ENTRIES = 16
BLOCK_POINTS = 4096
#: Far more than the rounding error of a square root and a sum, so that no bound is ever too tight.
OUTWARDS = 1e-9


def as_integers(vectors: np.ndarray) -> np.ndarray:
    """Components times ``SCALE``, rounded down. They end at a bound that keeps any squared distance below 2^62."""
    bound = int((2 ** 60 / max(vectors.shape[1], 1)) ** 0.5)
    return np.clip(np.floor(SCALE * vectors.astype(np.float64)), -bound, bound).astype(np.int64)


def in_parts(integers: np.ndarray, parts: int) -> np.ndarray:
    """(part, row, place): equal consecutive parts; zeros fill up the last one where the length doesn't divide."""
    width = -(-integers.shape[1] // parts)
    filled = np.pad(integers, ((0, 0), (0, width * parts - integers.shape[1])))
    return filled.reshape(len(integers), parts, width).transpose(1, 0, 2)


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] + (entries ** 2).sum(1) - 2 * (points @ entries.T)


@dataclass
class Division:
    """Some entries of a codebook: scanned as they are, or divided further by split points."""

    members: np.ndarray
    splits: np.ndarray
    below: list[Division]
    low: np.ndarray  # least distance from split point i to an entry of division j
    high: np.ndarray


def divide(entries: np.ndarray, members: np.ndarray) -> Division:
    """Pick split points far from each other, and put every other entry with the nearest one."""
    splits = [0]
    nearest = squared_distances(entries[members], entries[members[:1]])[:, 0]
    while len(members) > LEAF_ENTRIES and len(splits) < SPLIT_POINTS and nearest.max() > 0:
        splits.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(entries[members], entries[members[splits[-1:]]])[:, 0])
    if len(splits) == 1:  # few entries, or equal ones
        return Division(members, members[:0], [], np.empty((0, 0)), np.empty((0, 0)))
    distances = squared_distances(entries[members[splits]], entries[members])
    owner = distances.argmin(0)
    owner[splits] = -1
    groups = [np.flatnonzero(owner == j) for j in range(len(splits)) if (owner == j).any()]
    roots = np.sqrt(distances)
    low = np.array([roots[:, g].min(1) for g in groups]).T * (1 - OUTWARDS)
    high = np.array([roots[:, g].max(1) for g in groups]).T * (1 + OUTWARDS)
    return Division(members[:0], members[splits], [divide(entries, members[g]) for g in groups], low, high)


class Codebook:
    """Entries of one part, searched for the nearest one."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._tree = divide(entries, np.arange(len(entries)))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every point its nearest entry (the lowest of equally near ones) and their squared distance."""
        entry = np.full(len(points), len(self.entries))
        distance = np.full(len(points), np.iinfo(np.int64).max)
        for start in range(0, len(points), BLOCK_POINTS):
            block = slice(start, start + BLOCK_POINTS)
            self._search(self._tree, points[block], np.arange(len(points[block])), entry[block], distance[block])
        return entry, distance

    def _compare(self, members: np.ndarray, points: np.ndarray, rows: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> np.ndarray:
        found = squared_distances(points[rows], self.entries[members])
        least = found.min(1)
        first = np.where(found == least[:, None], members, len(self.entries)).min(1)
        better = (least < distance[rows]) | ((least == distance[rows]) & (first < entry[rows]))
        entry[rows[better]], distance[rows[better]] = first[better], least[better]
        return found

    def _search(self, division: Division, points: np.ndarray, rows: np.ndarray, entry: np.ndarray, distance: np.ndarray) -> None:
        if not len(rows):
            return
        if not division.below:
            self._compare(division.members, points, rows, entry, distance)
            return
        away = np.sqrt(self._compare(division.splits, points, rows, entry, distance))
        for j, below in enumerate(division.below):
            radius = np.sqrt(distance[rows])[:, None]
            slack = (away + radius) * OUTWARDS
            apart = (away - radius - slack > division.high[:, j]) | (away + radius + slack < division.low[:, j])
            self._search(below, points, rows[~apart.any(1)], entry, distance)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, embedding array<double>) of rows that can be coded.

    Dropped are null vectors, those with null or non-finite components, and those of another length than most.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("embedding").isNotNull() & F.forall("embedding", finite))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("embedding") == (lengths.length if lengths else 0))


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    vectors = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
    return in_parts(as_integers(vectors.reshape(batch.num_rows, -1)), parts)


def _improve(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every used entry moved to the middle of the parts it is nearest to, rounded down."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for part, points in enumerate(_points(batch, parts)):
                entry, _ = books[part].nearest(points)
                np.add.at(sums[part], entry, points)
                counts[part] += np.bincount(entry, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.record_batch({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": counts[part, entry],
                               "sums": pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))})

    sums = vectors.select("embedding").mapInArrow(run, "part int, entry int, n long, sums array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i].cast("decimal(20,0)")) for i in range(width))).alias("sums"))
    better = codebooks.copy()
    for row in sums.collect():  # at most parts * entries rows
        better[row.part, row.entry] = [int(total) // row.n for total in row.sums]
    return better


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """(part, entry, place) whole numbers, from usable vectors.

    The first entries are those of the smallest ids; a table of fewer vectors gets as many entries.
    """
    prepare(vectors.sparkSession)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").select("embedding").limit(entries).collect()
    length = len(first[0].embedding) if first else 0
    codebooks = in_parts(as_integers(np.array([r.embedding for r in first], np.float64).reshape(len(first), length)), parts)
    for _ in range(rounds if first else 0):
        codebooks = _improve(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, entries array<int>, error long): every part's nearest entry, and the squared distances' sum."""
    prepare(vectors.sparkSession)
    codebooks = np.ascontiguousarray(codebooks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(entries) for entries in codebooks]
        for batch in batches:
            if batch.num_rows:
                found = [book.nearest(points) for book, points in zip(books, _points(batch, len(books)), strict=True)]
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                    "entries": pa.array(np.stack([entry for entry, _ in found], 1).tolist(), pa.list_(pa.int32())),
                    "error": sum(distance for _, distance in found)})

    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        run, f"vec_id {types['vec_id']}, label {types['label']}, entries array<int>, error long")


def code_digests(embeddings: DataFrame) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) of every usable vector.

    code has two hex digits a part. label_error is the sum of error over the vectors of the same label, null
    being one; it is null where it exceeds a long. The last column identifies the learned codebooks.
    """
    vectors = usable_vectors(embeddings)
    codebooks = learn_codebooks(vectors)
    coded = encode_vectors(vectors, codebooks).checkpoint()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum(F.col("error").cast("decimal(20,0)")).try_cast("long").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "").alias("code"), "error", "label_error",
        F.lit(sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"))
