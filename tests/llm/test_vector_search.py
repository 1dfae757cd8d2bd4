import os

import numpy as np

from burstline.llm.vector_search import nearest_neighbours, neighbours_of_every_hundredth, usable_vectors


def brute_force(ids, vectors, query, k=10):
    distances = np.sqrt(((vectors - vectors[ids.index(query)]) ** 2).sum(axis=1))
    return sorted((d, i) for d, i in zip(distances.tolist(), ids, strict=True) if i != query)[:k]


def test_recall_and_exact_scores(spark, data_dir):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.1", "embeddings.parquet"))
    usable = usable_vectors(table)
    rows = sorted(map(tuple, usable.collect()))
    ids, vectors = [r[0] for r in rows], np.array([r[1] for r in rows])
    got = {}
    for r in nearest_neighbours(usable, usable.where("vec_id % 100 = 0"), shard_vectors=700).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    assert sorted(got) == [i for i in ids if i % 100 == 0]
    hits = 0
    for query, found in got.items():
        true = brute_force(ids, vectors, query)
        assert sorted(found) == list(range(1, 11))
        assert [found[i] for i in range(1, 11)] == sorted(found.values())
        hits += len({i for _, i in true} & {i for _, i in found.values()})
        assert all(abs(s - np.sqrt(((vectors[ids.index(v)] - vectors[ids.index(query)]) ** 2).sum())) < 1e-12 for s, v in found.values())
    assert hits / (10 * len(got)) > 0.95


def test_odd_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]),
            (8, [None, 1.0]), (None, [1.0, 1.0]), (9, [0.0, 1.0]), (10, [1.0, 2.0, 3.0]), (100, [0.0, 1.0]), (200, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.query_id, r.rank, r.vec_id) for r in neighbours_of_every_hundredth(table).collect()]
    assert sorted(got) == [(0, 1, 1), (0, 2, 2), (0, 3, 9), (0, 4, 100), (100, 1, 9), (100, 2, 0), (100, 3, 1), (100, 4, 2)]
    assert neighbours_of_every_hundredth(table.where("false")).count() == 0
    copies = spark.range(3000).selectExpr("id as vec_id", "array(1.0D, id % 2 + 1.0D) as embedding", "1 as shard")
    first = [r.vec_id for r in neighbours_of_every_hundredth(copies).where("query_id = 0").orderBy("rank").collect()]
    assert first == list(range(2, 22, 2))
