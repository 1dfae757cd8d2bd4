"""Exact removal of byte strings that occur more than once in a corpus, by a distributed suffix merge sort.

Each map task sorts suffixes into runs and front-codes them: a suffix is stored as the length it shares with
the one before it and the rest. The runs are exchanged by the hash of the suffixes' first ``GRAM_BYTES``
bytes, so suffixes with a longer common prefix meet, and a loser tree merges them without comparing known
prefixes again. The merge leaves each suffix's common prefix with its neighbour.

Not every suffix is sorted. In each window the gram with the smallest hash marks the place where a suffix
starts; equal windows have it at equal offsets. A suffix carries the bytes before it, so that each window
around it is judged exactly: equal right parts from the common prefixes, equal left parts from a running
hash. Places whose gram occurs once in the corpus are left out, as none of their windows can recur. Windows
of the few hottest grams are counted one by one with a pre-aggregating group-by.

Texts are UTF-8 bytes and matches never cross texts; null is empty; texts shorter than ``window`` lose
nothing. Repeated rows count as occurrences of each other.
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
from burstline.llm.suffix_merge import front_decode, merge_runs, neighbour_prefixes
from burstline.llm.text_arrays import byte_values, mix, text_blocks, with_row_keys

WINDOW_BYTES = 200
GRAM_BYTES = 64
RUN_SUFFIXES = 1 << 16
BUCKET_SUFFIXES = 1 << 15
RUN = ("bucket long, shared binary, lengths binary, tails binary, left_lengths binary, lefts binary, "
       "key_a binary, key_b binary, places binary")


def _scan(batch: pa.RecordBatch, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, Minimisers]]:
    values = byte_values()
    for first_row, _, data, bounds in text_blocks(batch.column("text")):
        yield first_row, data, bounds, Minimisers(values[data], bounds, window, min(GRAM_BYTES, window))


def _sorted_run(held: list[tuple]) -> Iterator[dict]:
    """One front-coded piece per bucket from the gathered suffixes."""
    bucket, key_a, key_b, place = (np.concatenate(x) for x in zip(*(h[:4] for h in held), strict=True))
    rights, lefts = [x for h in held for x in h[4]], [x for h in held for x in h[5]]
    buckets = bucket.tolist()
    order = sorted(range(len(rights)), key=lambda i: (buckets[i], rights[i]))
    cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)).tolist()
    for begin, end in zip(cuts, [*cuts[1:], len(order)], strict=True):
        of = order[begin:end]
        suffixes = [rights[i] for i in of]
        shared = neighbour_prefixes(suffixes)
        yield {
            "bucket": buckets[of[0]], "shared": np.array(shared, np.int32).tobytes(),
            "lengths": np.array([len(s) for s in suffixes], np.int32).tobytes(),
            "tails": b"".join(s[k:] for s, k in zip(suffixes, shared, strict=True)),
            "left_lengths": np.array([len(lefts[i]) for i in of], np.int32).tobytes(),
            "lefts": b"".join(lefts[i] for i in of), "key_a": key_a[of].tobytes(), "key_b": key_b[of].tobytes(),
            "places": place[of].tobytes()}


def _left_matrix(lefts: list[np.ndarray], lengths: np.ndarray, width: int) -> np.ndarray:
    """Row i holds the bytes before suffix i, nearest first, padded with zeros."""
    flat, ends = np.concatenate([*lefts, np.zeros(1, np.uint8)]), np.cumsum(lengths)
    back = np.arange(width)
    at = ends[:, None] - 1 - back
    return np.where(back < lengths[:, None], flat[np.maximum(at, 0)], 0)


def _repeated_windows(shares: np.ndarray, lengths: np.ndarray, lefts: np.ndarray, left_lengths: np.ndarray,
                      window: int) -> np.ndarray:
    """[i, p]: the window that starts p bytes before merged suffix i also starts elsewhere."""
    values = byte_values()
    out = np.zeros((len(shares), lefts.shape[1] + 2), dtype=bool)
    left_hash = np.zeros(len(shares), dtype=np.uint64)
    for back in range(lefts.shape[1] + 1):
        if back:
            left_hash = mix(left_hash + values[lefts[:, back - 1]])
        group = np.cumsum(shares < window - back).astype(np.uint64)  # equal right parts
        at = np.flatnonzero((lengths >= window - back) & (left_lengths >= back))
        keys = mix(left_hash[at] + mix(group[at]))
        order = np.argsort(keys)
        same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        out[at[order[same]], back] = out[at[order[same + 1]], back] = True
    return out


def repeated_byte_ranges(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(key_a, key_b, start, end): byte ranges covered by strings of ``window`` bytes that also start elsewhere."""
    prepare(documents.sparkSession)
    reach = window - min(GRAM_BYTES, window)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, found in _scan(batch, window):
                yield count_places(found.grams[found.places()])

    repeated = repeated_minimisers(documents, places)
    bitmap, hot = repeated.bitmap, repeated.hot
    total = repeated.table.agg(F.sum("places")).first()[0] or 0
    bucket_bits = max(0, (total // BUCKET_SUFFIXES).bit_length())

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            key_a, key_b = batch.column("key_a").to_numpy(), batch.column("key_b").to_numpy()
            for first_row, data, bounds, found in _scan(batch, window):
                at = found.places()
                grams = found.grams[at]
                wanted = in_bitmap(bitmap.value, grams) & ~np.isin(grams, hot.value)
                at, grams = at[wanted], grams[wanted]
                row, text = found.row[at], data.tobytes()
                begin, end = bounds[row], bounds[row + 1]
                bucket = (mix(grams) >> np.uint64(1) >> np.uint64(63 - bucket_bits)).astype(np.int64)
                rights = [text[a:b] for a, b in zip(at.tolist(), np.minimum(at + window, end).tolist(), strict=True)]
                lefts = [text[a:b] for a, b in zip(np.maximum(at - reach, begin).tolist(), at.tolist(), strict=True)]
                held.append((bucket, key_a[first_row + row], key_b[first_row + row], at - begin, rights, lefts))
                size += len(at)
                if size >= RUN_SUFFIXES:
                    yield pa.RecordBatch.from_pylist(list(_sorted_run(held)), RUN_SCHEMA)
                    held, size = [], 0
        if size:
            yield pa.RecordBatch.from_pylist(list(_sorted_run(held)), RUN_SCHEMA)

    def merge(pieces: pa.Table) -> pa.Table:
        rows = pieces.to_pylist()
        decoded = []
        for r in rows:
            shared = np.frombuffer(r["shared"], np.int32)
            decoded.append((front_decode(shared, np.frombuffer(r["lengths"], np.int32), r["tails"]), shared.tolist()))
        merged = np.array(list(merge_runs(decoded)), dtype=np.int64)
        sizes = np.array([len(d[0]) for d in decoded])
        order = (np.cumsum(sizes) - sizes)[merged[:, 0]] + merged[:, 1]
        column = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rows])
        left_lengths = column("left_lengths", np.int32).astype(np.int64)
        lefts = _left_matrix([np.frombuffer(r["lefts"], np.uint8) for r in rows], left_lengths, reach)
        found = _repeated_windows(merged[:, 2], column("lengths", np.int32)[order], lefts[order], left_lengths[order], window)
        turns = np.flatnonzero(np.diff(np.pad(found, ((0, 0), (1, 0))).ravel().astype(np.int8), prepend=0))
        item, near = np.divmod(turns[0::2], found.shape[1] + 1)
        far = turns[1::2] % (found.shape[1] + 1) - 1
        place = column("places", np.int64)[order][item]
        return pa.table({"key_a": column("key_a", np.int64)[order][item], "key_b": column("key_b", np.int64)[order][item],
                         "start": place - (far - 1), "end": place - (near - 1) + window})

    def hot_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_a, key_b = batch.column("key_a").to_numpy(), batch.column("key_b").to_numpy()
            for first_row, _, bounds, found in _scan(batch, window):
                begin, columns = found.hot_runs(hot.value)
                row = found.row[begin]
                yield pa.record_batch(columns | {
                    "key_a": key_a[first_row + row], "key_b": key_b[first_row + row], "start": begin - bounds[row]})

    ranges = documents.mapInArrow(runs, RUN).groupBy("bucket").applyInArrow(merge, RANGES)
    if len(hot.value):
        ranges = ranges.unionByName(repeated_hot_ranges(documents.mapInArrow(hot_runs, HOT_RUNS), window))
    return ranges


RUN_SCHEMA = pa.schema([("bucket", pa.int64()), *((name.split()[0], pa.binary()) for name in RUN.split(", ")[1:])])


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans): the remaining bytes of each text, which may split characters.

    ``n_spans`` counts the maximal removed runs. Strings are judged on the input, not on what is left.
    """
    keyed = with_row_keys(documents)
    ranges = ranges_by_row(repeated_byte_ranges(keyed, window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_bytes, n_removed, n_spans = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("ranges"), strict=True):
                data, spans = (text.as_py() or "").encode(), 0
                n_bytes.append(len(data))
                if found.is_valid:
                    gone = covered(found.as_py(), len(data))
                    spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) > 0))
                    data = np.frombuffer(data, np.uint8)[~gone].tobytes()
                kept.append(data)
                n_removed.append(n_bytes[-1] - len(data))
                n_spans.append(spans)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "kept": pa.array(kept, pa.binary()),
                **{k: pa.array(v, pa.int64()) for k, v in
                   {"n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans}.items()}})

    id_type = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.join(ranges, ["key_a", "key_b"], "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {id_type}, kept binary, n_bytes long, n_removed long, n_spans long")


def byte_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) of every document after removal of repeated bytes."""
    return remove_repeated_bytes(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
