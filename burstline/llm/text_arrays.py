"""Whole Arrow batches of text as byte arrays, with word spans and 64-bit hashes by array operations.

Hashes are polynomials modulo 2**64 over random values per unit (byte or word), taken from one running
sum, so any span's hash costs a few array operations whatever its length. Such polynomials have equal values
for certain patterns of two units that are 1024 units long, so long words are hashed another way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19
LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15
_WORD_LIMIT = np.ones(256, dtype=bool)
_WORD_LIMIT[[9, 10, 11, 12, 13, 32]] = False
#: True for bytes that belong to a word when words end at ASCII white space.
SPACED_WORDS = _WORD_LIMIT


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (the finalizer of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for sequences of up to ``length`` units."""
    return _powers(max(1 << 20, 1 << int(length).bit_length()))


def byte_values(lower: bool = False) -> np.ndarray:
    """One random value per byte; ``lower`` gives A-Z the values of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


class SpanHashes:
    """Hashes of any spans of one sequence of 64-bit unit values."""

    def __init__(self, units: np.ndarray):
        up, self._down = powers(len(units) + 1)
        self._sums = np.zeros(len(units) + 1, dtype=np.uint64)
        np.cumsum(units * up[: len(units)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every run of ``width`` units, by start."""
        count = len(self._sums) - width
        if count <= 0:
            return np.empty(0, dtype=np.uint64)
        return mix((self._sums[width:] - self._sums[:count]) * self._down[:count])


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, row bounds) of blocks of about ``limit`` bytes; null is empty.

    A longer text makes a block of its own, so a block never splits a text.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, last, data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and the first word of each row (one more at the end)."""
    if not len(data):
        none = np.empty(0, dtype=np.int64)
        return none, none, np.zeros(len(bounds), dtype=np.int64)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = in_word[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = bounds[1:-1]
    cuts = cuts[before[cuts] & inside[cuts]]  # rows that meet inside a run of word bytes
    edges = np.flatnonzero(inside != before)
    starts = np.union1d(edges[0::2], cuts) if len(cuts) else edges[0::2]
    ends = np.union1d(edges[1::2], cuts) if len(cuts) else edges[1::2]
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """One hash per word: a polynomial for short ones, a sum of mixed bytes and places from ``LONG_WORD`` bytes on."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    values = byte_values(lower)
    hashes = SpanHashes(values[data]).of(starts, ends)
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        places = np.arange(1, ends[i] - starts[i] + 1, dtype=np.uint64) * np.uint64(_BASE)
        hashes[i] = mix(mix(values[data[starts[i]: ends[i]]] ^ mix(places)).sum(keepdims=True))[0]
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, by doubling."""
    if len(values) < width:
        return values[:0]
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def with_row_keys(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(key_a, key_b, doc_id, text): two hashes name a row by id and text, also where ids are null or repeated.

    Rows equal in both share a key, which is right for them: whatever holds for one holds for the other.
    """
    row_id, text = F.col(id_column), F.col(text_column).cast("string")
    return documents.select(
        F.xxhash64(row_id, text).alias("key_a"), F.xxhash64(F.lit(1), text, row_id).alias("key_b"),
        row_id.alias("doc_id"), text.alias("text"))
