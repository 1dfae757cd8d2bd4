"""Windows of a sequence that occur more than once in a corpus: the parts that word and byte dedup share.

A window's minimiser is its smallest gram hash. Equal windows have equal minimisers, so a minimiser seen at
one place only rules out all its windows. ``repeated_minimisers`` counts them over the whole corpus and
packs those seen twice or more into a bitmap of a fixed size. A full bitmap lets more windows through to the
exact comparison and never loses one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.text_arrays import SpanHashes, mix, sliding_min

FILTER_BITS = 27
#: A minimiser with over 1 / HOT_SHARE of all minimiser places, or over HOT_PLACES, is hot. Only a corpus with
#: more than HOT_LIMIT * HOT_PLACES places has a higher bar, so that at most HOT_LIMIT (32 MB) are broadcast.
HOT_SHARE = 2000
HOT_PLACES = 1 << 15
HOT_LIMIT = 1 << 22
#: Windows of different runs are compared about this many at a time before they are compared one by one.
PART_WINDOWS = 16
RANGES = "key_a long, key_b long, start long, end long"


class Minimisers:
    """The minimisers of a block whose rows hold ``units`` (64-bit values); rows start at ``first``."""

    def __init__(self, units: np.ndarray, first: np.ndarray, window: int, gram: int):
        self.window, self.gram, self.hashes = window, gram, SpanHashes(units)
        self.grams = self.hashes.windows(gram)
        span = window - gram + 1
        self.smallest = sliding_min(self.grams, span)
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.row = row
        self.valid = row[: len(self.smallest)] == row[window - 1:] if len(self.smallest) else np.empty(0, dtype=bool)

    def places(self) -> np.ndarray:
        """Where a gram is the smallest of some window that lies in one row."""
        span = self.window - self.gram + 1
        if not len(self.smallest):
            return np.empty(0, dtype=np.int64)
        # The largest minimum over the windows that cover a gram equals the gram itself exactly there.
        flipped = np.full(len(self.smallest) + 2 * (span - 1), np.iinfo(np.uint64).max, dtype=np.uint64)
        flipped[span - 1: span - 1 + len(self.smallest)] = np.where(self.valid, ~self.smallest, np.iinfo(np.uint64).max)
        return np.flatnonzero(~sliding_min(flipped, span) == self.grams)

    def runs(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First window and window count of each run of ``wanted`` windows with one minimiser in one row."""
        at = np.flatnonzero(wanted & self.valid)
        if not len(at):
            return at, at
        new = np.ones(len(at), dtype=bool)
        new[1:] = (np.diff(at) > 1) | (self.smallest[at[1:]] != self.smallest[at[:-1]]) | (self.row[at[1:]] != self.row[at[:-1]])
        begins = np.flatnonzero(new)
        return at[begins], np.diff(np.append(begins, len(at)))

    def hot_runs(self, hot: np.ndarray) -> tuple[np.ndarray, dict]:
        """First windows of the runs whose minimiser is in ``hot``, and the columns that HOT_RUNS adds.

        Equal windows of a run that overlap or touch, as in a word said again and again, make one entry. The entries
        ascend by place, and neighbouring ones form parts. Parts are cut at distances from the minimiser's first place,
        so that equal passages of different runs have equal parts wherever those runs begin.
        """
        wanted = np.isin(self.smallest, hot)
        begin, count = self.runs(wanted)
        windows = self.hashes.windows(self.window)
        place = np.flatnonzero(wanted & self.valid)
        run = np.repeat(np.arange(len(begin)), count)
        order = np.lexsort((windows[place], run))  # stable, so places ascend
        place, run = place[order], run[order]
        value = windows[place]
        new = np.ones(len(place), dtype=bool)
        new[1:] = (np.diff(run) > 0) | (value[1:] != value[:-1]) | (np.diff(place) > self.window)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(place))[: len(first)] - 1
        order = np.lexsort((place[first], run[first]))
        first, last = first[order], last[order]
        value, run = value[first], run[first]
        near, far = place[first] - begin[run], place[last] - begin[run]
        entries = pa.StructArray.from_arrays(
            [value.view(np.int64), near.astype(np.int32), far.astype(np.int32)], ["window", "first", "last"])
        part = (near - self._first_places(begin)[run]) // min(PART_WINDOWS, self.window)
        cuts = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(part, prepend=0) != 0))
        sums = lambda of, by: by.reduceat(of, cuts) if len(cuts) else of
        parts = pa.StructArray.from_arrays(
            [sums(mix(value), np.add).view(np.int64), near[cuts].astype(np.int32), sums(far, np.maximum).astype(np.int32),
             (cuts - np.searchsorted(run, run[cuts]) + 1).astype(np.int32), np.diff(np.append(cuts, len(run))).astype(np.int32)],
            ["part", "first", "last", "entry", "entries"])
        lists = lambda rows, items: pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(len(begin) + 1)).astype(np.int32), items)
        return begin, {
            "gram": self.smallest[begin].view(np.int64), "whole": SpanHashes(windows).of(begin, begin + count).view(np.int64),
            "size": count.astype(np.int64),
            "windows": lists(run, entries), "parts": lists(run[cuts], parts)}

    def _first_places(self, begin: np.ndarray) -> np.ndarray:
        """How far after each window's start its minimiser first occurs."""
        out = np.zeros(len(begin), dtype=np.int64)
        for at in range(0, len(begin), 1 << 14):  # bounds the memory for a long text
            some = begin[at: at + (1 << 14)]
            grams = np.lib.stride_tricks.sliding_window_view(self.grams, self.window - self.gram + 1)[some]
            out[at: at + len(some)] = (grams == self.smallest[some, None]).argmax(axis=1)
        return out


def count_places(hashes: np.ndarray, prefixes: np.ndarray | None = None) -> pa.RecordBatch:
    """(gram, places, prefix) of one block, already summed by gram."""
    grams, first, places = np.unique(hashes, return_index=True, return_counts=True)
    prefix = np.zeros(len(grams), dtype=np.int64) if prefixes is None else prefixes[first]
    return pa.record_batch({"gram": grams.view(np.int64), "places": places.astype(np.int64), "prefix": prefix})


PLACES = "gram long, places long, prefix long"


def hash_bitmap(table: DataFrame, column: str, bits: int = FILTER_BITS) -> Broadcast:
    """A broadcast bitmap of 2**bits slots with those of the column's 64-bit hashes set."""
    slot = F.col(column).bitwiseAND((1 << bits) - 1) + 1
    pages = table.groupBy(F.bitmap_bucket_number(slot).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("slots"))
    bitmap = np.zeros(max(1 << (bits - 3), 4096), dtype=np.uint8)
    for page, slots in pages.toLocalIterator():  # at most 2**bits bits in all
        bitmap[(page - 1) * 4096: page * 4096] = np.frombuffer(slots, dtype=np.uint8)
    return table.sparkSession.sparkContext.broadcast(bitmap)


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's slot is set: true for every hash put in, and for few others."""
    slot = (hashes & np.uint64(8 * len(bitmap) - 1)).astype(np.int64)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def hot_bar(total: int) -> int:
    """The number of places over which a minimiser is hot, among ``total`` places."""
    return max(min(total // HOT_SHARE, HOT_PLACES), total // HOT_LIMIT, 1000)


@dataclass
class Repeated:
    """Grams that are minimisers at two places or more. ``table`` holds them with their counts."""

    table: DataFrame
    bitmap: Broadcast
    hot: Broadcast


def repeated_minimisers(documents: DataFrame, places: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                        filter_bits: int = FILTER_BITS) -> Repeated:
    """Count minimiser places over all ``documents`` and keep those that recur."""
    counted = documents.mapInArrow(places, PLACES).groupBy("gram").agg(
        F.sum("places").alias("places"), F.min("prefix").alias("prefix"))
    table = counted.where("places > 1").checkpoint()
    bitmap = hash_bitmap(table, "gram", filter_bits)
    total = table.agg(F.sum("places")).first()[0] or 0
    hot = table.where(F.col("places") > hot_bar(total)).select("gram").toArrow().column("gram").to_numpy()
    context = documents.sparkSession.sparkContext
    return Repeated(table, bitmap, context.broadcast(np.sort(hot.astype(np.int64).view(np.uint64))))


HOT_RUNS = ("gram long, whole long, size long, windows array<struct<window: long, first: int, last: int>>, "
            "parts array<struct<part: long, first: int, last: int, entry: int, entries: int>>, "
            "key_a long, key_b long, start long")


def repeated_hot_ranges(runs: DataFrame, width: int) -> DataFrame:
    """Ranges covered by repeated windows of hot minimisers, from runs of consecutive windows (HOT_RUNS).

    ``whole`` is the hash of a run's content and ``size`` its number of windows; ``windows`` says where in the run
    each different one starts first and last, and ``parts`` which of them stand together. Equal runs are added up in the
    map tasks and found repeated as a whole, then equal parts of different runs; only the windows of different parts are
    counted one by one. So near copies make rows for the places where they differ, not for every window. Joins are
    of the kind that Spark splits when skewed. So a minimiser shared by a large part of the corpus never gathers in one task.
    """
    row = ["key_a", "key_b", "start"]
    different = runs.groupBy("gram", "whole").agg(
        F.count("*").alias("n"), F.first(F.struct(*row, "windows", "parts")).alias("run")).checkpoint()
    copies = runs.select("gram", "whole", *row, "size").join(different.where("n > 1").select("gram", "whole"), ["gram", "whole"])

    nested = F.expr("transform(run.parts, p -> struct(p.part, p.first, p.last, slice(run.windows, p.entry, p.entries) as windows))")
    parts = different.select("gram", "n", *(f"run.{c}" for c in row), F.inline(nested))
    different_parts = parts.groupBy("gram", "part").agg(
        F.sum("n").alias("n"), F.first(F.struct(*row, "windows")).alias("run")).checkpoint()
    shared = parts.where("n = 1").select("gram", "part", *row, "first", "last").join(
        different_parts.where("n > 1").select("gram", "part"), ["gram", "part"])

    windows = different_parts.select("gram", "n", *(f"run.{c}" for c in row), F.inline("run.windows"))
    repeated = windows.groupBy("gram", "window").agg(
        F.sum("n").alias("places"), F.max(F.col("last") > F.col("first")).alias("within")).where("places > 1 or within")
    single = windows.where("n = 1").join(repeated.select("gram", "window"), ["gram", "window"])
    found = lambda rows, first, last: rows.select(
        "key_a", "key_b", (F.col("start") + first).alias("start"), (F.col("start") + last + width).alias("end"))
    return (found(copies, F.lit(0), F.col("size") - 1).unionByName(found(shared, F.col("first"), F.col("last")))
            .unionByName(found(single, F.col("first"), F.col("last"))))


def ranges_by_row(ranges: DataFrame) -> DataFrame:
    """One row per document key with its covered ranges, sorted."""
    return ranges.groupBy("key_a", "key_b").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))


def covered(ranges: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``length`` places lie in any range."""
    steps = np.zeros(length + 1, dtype=np.int64)
    if ranges is not None and len(ranges):
        np.add.at(steps, [r["start"] for r in ranges], 1)
        np.add.at(steps, [r["end"] for r in ranges], -1)
    return np.cumsum(steps[:-1]) > 0
