"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find groups.

A document is the set of its distinct word shingles. SuperMinHash gives each element one rank per signature
slot: in step j it offers j plus a random fraction to the j-th slot of its own permutation. The ranks of an
element are correlated, which lowers the variance, and the steps end once no later offer can win. Signatures
are cut into bands; documents that agree on a band are candidates. With 42 bands of 6 slots a pair at
similarity 0.8 shares no band three times in a million, and unrelated texts with a common passage hardly ever do.

Documents with equal sets count as one node throughout. Candidates form clusters, and within a cluster links
are confirmed on the full sets: one node is compared with all others at a time, always from the smallest
unfinished group, until one group is left. So every link that joins groups is found, while the output is no
larger than the cluster. Clusters over ``BLOCK_NODES`` are verified by pairs of blocks, in as many tasks.

Texts are lower-cased (A-Z) and split at ASCII white space. With fewer words than a shingle has, the whole
sequence is the one shingle. Null, empty and blank texts have an empty set and are linked with nothing.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.components import connected_components
from burstline.llm.repeats import hash_bitmap, in_bitmap
from burstline.llm.session import prepare
from burstline.llm.text_arrays import SPACED_WORDS, SpanHashes, mix, text_blocks, word_hashes, word_spans

SLOTS = 256
BAND_SLOTS = 6
BLOCK_NODES = 4096


def super_min_hash(elements: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """The signature of a set of 64-bit hashes; ``slots`` is a power of two."""
    signature = np.full(slots, np.inf)
    start = (elements >> np.uint64(8)).astype(np.int64)
    stride = (elements >> np.uint64(33)).astype(np.int64) | 1  # odd, so the steps visit every slot once
    chunk = max(1, min(slots, int(2 * slots * np.log(slots) / max(len(elements), 1))))
    for first in range(0, slots, chunk):
        step = np.arange(first, min(first + chunk, slots))
        fraction = mix(elements[:, None] + (step + 1).astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
        offers = step + (fraction >> np.uint64(12)) * 2.0 ** -52
        np.minimum.at(signature, ((start[:, None] + stride[:, None] * step) & (slots - 1)).ravel(), offers.ravel())
        if signature.max() < step[-1] + 1:
            break
    return signature


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    for first_row, last_row, data, bounds in text_blocks(texts):
        starts, ends, first = word_spans(data, bounds, SPACED_WORDS)
        words = SpanHashes(word_hashes(data, starts, ends, lower=True))
        shingles = words.windows(size)
        for row in range(last_row - first_row):
            begin, end = int(first[row]), int(first[row + 1])
            if end - begin >= size:
                yield np.unique(shingles[begin: end - size + 1])
            else:
                yield words.of(np.array([begin]), np.array([end]))[: end - begin]


def _node(shingles: np.ndarray) -> tuple[bytes, int]:
    """A 128-bit name of a set, and its first half as a number."""
    halves = mix(np.array([shingles.sum(), mix(shingles).sum()], dtype=np.uint64) + np.uint64(len(shingles)))
    return halves.astype(">u8").tobytes(), int(halves[:1].view(np.int64)[0])


def _features(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, counts, bands = [], [], []
            for shingles in _shingle_sets(batch.column("text"), size):
                nodes.append(_node(shingles)[0])
                counts.append(len(shingles))
                if len(shingles):
                    slots = super_min_hash(shingles).view(np.uint64)
                    band = SpanHashes(slots).of(at := np.arange(0, SLOTS - BAND_SLOTS + 1, BAND_SLOTS), at + BAND_SLOTS)
                    bands.append(mix(band + at.astype(np.uint64)).view(np.int64))
                else:
                    bands.append(np.empty(0, np.int64))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "node": pa.array(nodes, pa.binary()),
                "n_shingles": pa.array(counts, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64()))})
    return run


def linking_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all groups of similar enough sets: a spanning forest of the full similarity graph."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    elements, flat = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(elements), dtype=np.int32)
    group = list(range(len(sets)))  # the group of each set; groups merge into the larger one
    members = {i: [i] for i in group}
    waiting = {i: [i] for i in group}  # sets not yet compared with all others
    queue = [(1, i) for i in group]
    links = []
    while len(waiting) > 1:
        size, own = heapq.heappop(queue)
        if own not in waiting or size != len(members[own]):
            continue
        if not waiting[own]:
            del waiting[own]  # compared with everything: no more links lead out
            continue
        x = waiting[own].pop()
        mark[flat[starts[x]: starts[x] + sizes[x]]] = 1
        shared = np.add.reduceat(mark[flat], starts)
        mark[flat[starts[x]: starts[x] + sizes[x]]] = 0
        for y in np.flatnonzero(100 * shared >= percent * (sizes + sizes[x] - shared)).tolist():
            a, b = sorted((group[x], group[y]), key=lambda g: len(members[g]))
            if a != b:
                links.append((x, y))
                for i in members[a]:
                    group[i] = b
                members[b] += members.pop(a)
                waiting.setdefault(b, []).extend(waiting.pop(a, []))
        heapq.heappush(queue, (len(members[group[x]]), group[x]))
    return links


def _verified(clusters: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar enough nodes of each cluster, from (node, component) rows."""
    clusters = clusters.checkpoint()
    probe = F.conv(F.hex(F.substring("node", 1, 8)), 16, -10).cast("long")
    wanted = hash_bitmap(clusters.select(probe.alias("probe")), "probe")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for shingles in _shingle_sets(batch.column("text"), size):
                node, probe = _node(shingles)
                if len(shingles) and in_bitmap(wanted.value, np.array([probe]).view(np.uint64))[0]:
                    found.append((node, shingles.tobytes()))
            yield pa.record_batch([pa.array([f[i] for f in found], pa.binary()) for i in (0, 1)], ["node", "shingles"])

    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        pairs = linking_pairs([np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")], percent)
        return pa.table([pa.array([nodes[p[i]] for p in pairs], pa.binary()) for i in (0, 1)], ["a", "b"])

    whole = documents.select("text").mapInArrow(sets, "node binary, shingles binary").groupBy("node").agg(
        F.first("shingles").alias("shingles"))
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    own = F.pmod(F.hash("node"), F.col("blocks"))
    # A node meets its own block and each other one: a task for every pair of blocks, one in most clusters.
    tasks = clusters.join(blocks, "component").select("node", "component", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "node", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return tasks.join(whole, "node").groupBy("component", "low", "high").applyInArrow(link, "a binary, b binary")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per document.

    ``component_id`` is the smallest doc_id that can be reached over links, itself included; ``kept`` marks
    the document that has it. Two documents are linked if their shingle sets share at least ``percent``
    percent of their union. Null ids count only where a group has no other.
    """
    prepare(documents.sparkSession)
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.mapInArrow(
        _features(shingle_words), f"doc_id {id_type}, node binary, n_shingles long, bands array<long>").checkpoint()
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("smallest"), F.first("bands").alias("bands"))
    places = nodes.select("node", F.explode("bands").alias("bucket"))
    heads = places.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("high")).where("b != high").drop("high")
    candidates = places.join(heads, "bucket").select(F.col("node").alias("a"), "b").distinct()
    links = _verified(connected_components(candidates), documents, shingle_words, percent)
    groups = connected_components(links)

    named = nodes.select("node", "smallest").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    classes = named.join(lowest, "component").select("node", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", "n_shingles", "node").join(classes, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
