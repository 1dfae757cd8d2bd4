"""Exact removal of word passages that occur more than once in a corpus.

Every window of ``window`` consecutive words is judged. Consecutive windows that share a minimiser travel as
one packed string (a super-k-mer) to the minimiser's bucket, where sorting the windows counts them exactly.
Windows whose minimiser occurs at one place only cannot recur and stay at home. Windows of the few hottest
minimisers are counted one by one with a pre-aggregating group-by instead of meeting in one bucket.

Words are runs of characters other than ASCII white space, compared unchanged. A null text has no words.
Texts shorter than a window lose nothing. Repeated rows count as occurrences of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.repeats import (
    HOT_RUNS, RANGES, Minimisers, count_places, covered, in_bitmap, ranges_by_row, repeated_hot_ranges,
    repeated_minimisers,
)
from burstline.llm.session import prepare
from burstline.llm.text_arrays import (
    SPACED_WORDS, SpanHashes, mix, text_blocks, with_row_keys, word_hashes, word_spans,
)

WINDOW_WORDS = 35
GRAM_WORDS = 5
BUCKET_BYTES = 8 << 20
PACKED = "bucket long, key_a long, key_b long, start long, windows long, words string"


def _scan(batch: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """(first row, bytes, word starts, word ends, first words, minimisers) by block."""
    for first_row, _, data, bounds in text_blocks(batch.column("text")):
        starts, ends, first = word_spans(data, bounds, SPACED_WORDS)
        yield first_row, data, starts, ends, first, Minimisers(
            word_hashes(data, starts, ends), first, window, min(GRAM_WORDS, window))


def _row_keys(batch: pa.RecordBatch, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return batch.column("key_a").to_numpy()[rows], batch.column("key_b").to_numpy()[rows]


def _bucket_ranges(bucket: np.ndarray, key_a, key_b, start: np.ndarray, windows: np.ndarray, packed: pa.Array,
                   window: int) -> Iterator[pa.RecordBatch]:
    """Ranges of the repeated windows among whole buckets of packed strings."""
    packed = packed.cast(pa.large_string())
    _, offsets, data = packed.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[packed.offset: packed.offset + len(packed) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[bounds[0]: bounds[-1]]
    starts, ends, first = word_spans(data, bounds - bounds[0], SPACED_WORDS)
    hashes = SpanHashes(word_hashes(data, starts, ends)).windows(window)
    row = np.repeat(np.arange(len(bucket)), windows)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    keys = mix(hashes[first[row] + nth] + mix(bucket.view(np.uint64))[row])
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    at = np.flatnonzero(repeated)
    if len(at):
        new = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(row[at]) > 0)))
        last = np.append(new[1:], len(at)) - 1
        of, begin = row[at[new]], start[row[at[new]]] + nth[at[new]]
        yield pa.record_batch({"key_a": key_a[of], "key_b": key_b[of], "start": begin,
                               "end": begin + (at[last] - at[new]) + window})


def repeated_word_ranges(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(key_a, key_b, start, end): word ranges covered by windows that also start elsewhere.

    ``documents`` comes from ``with_row_keys``. Ranges of one row may overlap.
    """
    prepare(documents.sparkSession)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, found in _scan(batch, window):
                yield count_places(found.grams[found.places()])

    repeated = repeated_minimisers(documents, places)
    bitmap, hot = repeated.bitmap, repeated.hot

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, starts, ends, _, found in _scan(batch, window):
                wanted = in_bitmap(bitmap.value, found.smallest) & ~np.isin(found.smallest, hot.value)
                begin, count = found.runs(wanted)
                row = found.row[begin]
                key_a, key_b = _row_keys(batch, first_row + row)
                text = data.tobytes()
                yield pa.record_batch({
                    "bucket": found.smallest[begin].view(np.int64), "key_a": key_a, "key_b": key_b,
                    "start": begin - _first_of(found, row), "windows": count,
                    "words": pa.array([text[a:b] for a, b in zip(
                        starts[begin].tolist(), ends[begin + count + window - 2].tolist(), strict=True)],
                        pa.binary()).cast(pa.string())})

    def hot_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, *_, found in _scan(batch, window):
                begin, columns = found.hot_runs(hot.value)
                row = found.row[begin]
                key_a, key_b = _row_keys(batch, first_row + row)
                yield pa.record_batch(columns | {"key_a": key_a, "key_b": key_b, "start": begin - _first_of(found, row)})

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:  # sorted by bucket
            held.append(batch)
            size += batch.nbytes
            if size >= BUCKET_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                buckets = table.column("bucket").to_numpy()
                cut = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
                yield from _whole_buckets(table.slice(0, cut), window)
                held, size = table.slice(cut).to_batches(), table.slice(cut).nbytes if cut else 0
        if held:
            yield from _whole_buckets(pa.Table.from_batches(held).combine_chunks(), window)

    ranges = (documents.mapInArrow(pack, PACKED).repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(count_buckets, RANGES))
    if len(hot.value):
        ranges = ranges.unionByName(repeated_hot_ranges(documents.mapInArrow(hot_runs, HOT_RUNS), window))
    return ranges


def _first_of(found: Minimisers, row: np.ndarray) -> np.ndarray:
    return np.searchsorted(found.row, row)


def _whole_buckets(table: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    if len(table):
        columns = [table.column(c).to_numpy() for c in ("bucket", "key_a", "key_b", "start", "windows")]
        yield from _bucket_ranges(*columns, table.column("words").combine_chunks(), window)


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, kept_text, n_words, n_removed): texts without the words of any repeated window.

    Kept words are joined by one space. Windows are judged on the input, not on what is left.
    """
    keyed = with_row_keys(documents)
    ranges = ranges_by_row(repeated_word_ranges(keyed, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, found in zip(batch.column("text"), batch.column("ranges"), strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if found.is_valid:
                    gone = covered(found.as_py(), len(words))
                    words = [word for word, drop in zip(words, gone.tolist(), strict=True) if not drop]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    id_type = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.join(ranges, ["key_a", "key_b"], "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {id_type}, kept_text string, n_words long, n_removed long")


def passage_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) of every document after passage removal."""
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
