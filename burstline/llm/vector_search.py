"""Approximate nearest neighbours on robust-pruned directed graphs, one graph per shard.

Vectors are dealt into shards of a bounded size. In each shard a graph is grown in batches: a greedy search
from the medoid proposes neighbours for every new vector, and relaxed distance pruning keeps those that no
kept neighbour covers (no kept one is closer to a candidate than ``1 / RELAX`` of the candidate's distance to
the vector), so edges stay few and diverse. Links back are pruned the same way. A beam search then
answers every query in every shard, in blocks, and the shards' best are merged.

The graph only finds candidates: distances of the results are computed in double precision on the original
vectors. Vectors that are null, empty, zero, or hold a null or non-finite component take no part, nor do
those with another dimension than most. Distances tie towards the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.session import prepare

SHARD_VECTORS = 4096
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 96
RELAX = 1.2
QUERY_BLOCK = 2048


def _distances(vectors: np.ndarray, norms: np.ndarray, points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of point i to vectors ``to[i]``; -1 is no vector and lies infinitely far."""
    products = np.einsum("ijk,ik->ij", vectors[to], points)
    return np.where(to < 0, np.inf, norms[to] - 2 * products + (points ** 2).sum(axis=1)[:, None])


def beam_search(vectors: np.ndarray, norms: np.ndarray, graph: np.ndarray, entry: int, points: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest vectors met on a greedy walk for each point (ids, squared distances), nearest first."""
    count = len(points)
    ids = np.full((count, beam), -1)
    far = np.full((count, beam), np.inf)
    ids[:, 0] = entry
    far[:, 0] = _distances(vectors, norms, points, ids[:, :1])[:, 0]
    open_, seen = ids >= 0, np.zeros((count, len(vectors)), dtype=bool)
    seen[:, entry] = True
    live = np.arange(count)
    while len(live):
        at = open_[live].argmax(axis=1)  # the nearest vector not walked from yet
        open_[live, at] = False
        near = graph[ids[live, at]]
        near = np.where(seen[live[:, None], near], -1, near)
        rows, columns = np.nonzero(near >= 0)
        seen[live[rows], near[rows, columns]] = True
        both = np.concatenate([ids[live], near], axis=1)
        reach = np.concatenate([far[live], _distances(vectors, norms, points[live], near)], axis=1)
        fresh = np.concatenate([open_[live], near >= 0], axis=1)
        order = np.argsort(reach, axis=1, kind="stable")[:, :beam]
        ids[live], far[live], open_[live] = (np.take_along_axis(x, order, axis=1) for x in (both, reach, fresh))
        live = live[open_[live].any(axis=1)]
    return ids, far


def robust_prune(vectors: np.ndarray, norms: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours for each of ``points`` (indexes) out of its candidates (-1: none)."""
    candidates = np.where(candidates == points[:, None], -1, candidates)
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    away = _distances(vectors, norms, vectors[points], candidates)
    order = np.argsort(away, axis=1, kind="stable")
    candidates, away = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(away, order, axis=1)
    kept = np.full((len(points), DEGREE), -1)
    rows = np.arange(len(points))
    for slot in range(DEGREE):
        first = np.isfinite(away).argmax(axis=1)
        chosen = np.where(np.isfinite(away[rows, first]), candidates[rows, first], -1)
        if (chosen < 0).all():
            break
        kept[:, slot] = chosen
        between = _distances(vectors, norms, vectors[chosen], candidates)
        away = np.where((chosen[:, None] >= 0) & (RELAX ** 2 * between <= away), np.inf, away)
        away[rows, first] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbours of every vector (one spare row of -1 at the end, for index -1) and the entry point."""
    norms = (vectors ** 2).sum(axis=1)
    entry = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.full((len(vectors) + 1, DEGREE), -1)
    order = np.random.default_rng(len(vectors)).permutation(len(vectors))
    order = np.concatenate([[entry], order[order != entry]])
    done = 1
    while done < len(order):
        new = order[done: done + min(max(done, 1), 256)]
        found, _ = beam_search(vectors, norms, graph, entry, vectors[new], BUILD_BEAM)
        graph[new] = robust_prune(vectors, norms, new, np.concatenate([found, np.tile(new[:16], (len(new), 1))], axis=1))
        source, target = np.repeat(new, DEGREE), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        ends, first, sizes = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(ends), sizes.max(initial=0)), -1)
        back[np.repeat(np.arange(len(ends)), sizes), np.arange(len(target)) - np.repeat(first, sizes)] = source
        for part in range(0, len(ends), 512):
            of = ends[part: part + 512]
            graph[of] = robust_prune(vectors, norms, of, np.concatenate([graph[of], back[part: part + 512]], axis=1))
        done += len(new)
    return graph, entry


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.combine_chunks().flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, embedding array<double>) of the vectors that take part."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~F.exists("embedding", bad))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common.n if common else 0))


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 10, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query, itself left out.

    Both inputs come from ``usable_vectors``. ``score`` is the Euclidean distance. A query meets each
    shard once, in blocks of queries; only its k best of a shard go on.
    """
    prepare(embeddings.sparkSession)
    shards = max(1, -(-embeddings.count() // shard_vectors))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    shard = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shards))
    asked = queries.distinct().withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).select(F.col("shard").cast("long"), "part", "vec_id", "embedding")

    def search(key, rows: Iterator[pa.RecordBatch], points: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, asked = pa.Table.from_batches(rows), pa.Table.from_batches(points)
        if not len(stored) or not len(asked):
            return
        exact, ids = _matrix(stored.column("embedding")), stored.column("vec_id").to_numpy()
        order = np.lexsort((*exact.T[:1], ids))
        exact, ids = exact[order], ids[order]
        vectors, same = np.unique(exact, axis=0, return_inverse=True)  # equal vectors are one node
        members = np.argsort(same, kind="stable")
        first = np.searchsorted(same[members], np.arange(len(vectors) + 1))
        light = vectors.astype(np.float32)
        graph, entry = build_graph(light)
        norms = (light ** 2).sum(axis=1)
        parts = asked.column("part").to_numpy()
        for part in np.unique(parts):
            own = asked.filter(pa.array(parts == part))
            points, query_ids = _matrix(own.column("embedding")), own.column("vec_id").to_numpy()
            found, _ = beam_search(light, norms, graph, entry, points.astype(np.float32), SEARCH_BEAM)
            out = []
            for point, query, near in zip(points, query_ids.tolist(), found, strict=True):
                near = near[near >= 0]
                score = np.sqrt(((vectors[near] - point) ** 2).sum(axis=1))
                best = []
                for i in np.lexsort((near, score)):
                    if len(best) > k and score[i] > best[-1][0]:
                        break
                    # The smallest ids of a node are enough: one may be the query's own.
                    best += [(score[i], v, query) for v in ids[members[first[near[i]]: first[near[i] + 1]][: k + 1]].tolist()]
                out += sorted(b for b in best if b[1] != query)[:k]
            yield pa.record_batch({"query_id": pa.array([o[2] for o in out], pa.int64()), "vec_id": pa.array([o[1] for o in out], pa.int64()),
                                   "score": pa.array([o[0] for o in out], pa.float64())})

    kind = "query_id long, vec_id long, score double"
    stored = embeddings.select(shard.alias("shard"), F.col("vec_id").cast("long"), "embedding")
    found = stored.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(
        lambda key, a, b: _table(search(key, a.to_batches(), b.to_batches())), kind)
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "b")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), F.col("b.score").alias("score"))


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _table(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(batches, _FOUND)


def neighbours_of_every_hundredth(embeddings: DataFrame) -> DataFrame:
    """The 10 nearest vectors of each vector whose id is divisible by 100."""
    vectors = usable_vectors(embeddings)
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
