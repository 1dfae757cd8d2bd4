import random
from hashlib import sha256
from math import floor, inf, nan

import numpy as np
import pytest

from burstline.llm.vector_codes import Codebook, code_digests, squared_distances

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def brute_force(rows, parts=4):
    """Plain loops over Python's whole numbers."""
    kept = sorted((i, [floor(1024 * x) for x in v], label) for i, v, label, _ in rows if v is not None and all(x is not None and abs(x) < inf for x in v))
    width = -(-len(kept[0][1]) // parts)
    cut = lambda v: [(v + [0] * width)[p * width: p * width + width] for p in range(parts)]
    points = [cut(v) for _, v, _ in kept]
    books = [[p[part] for p in points[:256]] for part in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda book, point: min((distance(entry, point), i) for i, entry in enumerate(book))
    for _ in range(4):
        for part, book in enumerate(books):
            members = {}
            for point in points:
                members.setdefault(nearest(book, point[part])[1], []).append(point[part])
            for i, some in members.items():
                book[i] = [sum(column) // len(some) for column in zip(*some, strict=True)]
    found = [[nearest(book, point[part]) for part, book in enumerate(books)] for point in points]
    errors = [sum(d for d, _ in parts_found) for parts_found in found]
    of_label = {}
    for (_, _, label), error in zip(kept, errors, strict=True):
        of_label[label] = of_label.get(label, 0) + error
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return [(i, "".join(f"{e:02x}" for _, e in f), error, of_label[label], digest)
            for (i, _, label), f, error in zip(kept, found, errors, strict=True)]


def made_up_vectors(n, width, seed=3):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(7)]
    for i in range(n):
        near = rng.choice(centres)
        yield i * 3 - 50, [float(np.float32(x + rng.gauss(0, .3))) for x in near], rng.choice([None, 1, 2]), "x"


@pytest.mark.parametrize(("n", "width"), [(600, 8), (300, 6), (40, 4), (1, 4)])
def test_equals_plain_loops(spark, n, width):
    rows = list(made_up_vectors(n, width))
    rows += [(10_000 + i, v, label, "copy") for i, (_, v, label, _) in enumerate(rows[:30])]
    odd = [(-99, None, 1, ""), (-98, [None] * width, 1, ""), (-97, [nan] * width, 1, ""), (-96, [inf] * width, 1, ""), (-95, [-inf] * width, 1, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    got = code_digests(table)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows))


def test_empty_table_and_other_lengths(spark):
    rows = [(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0, 3.0, 4.0], 1, ""), (3, [1.5, 2.0, 3.0, 4.0], None, ""), (4, [], 1, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.vec_id for r in code_digests(table).collect()) == [2, 3]
    assert code_digests(table.where("false")).count() == 0


def test_search_is_exact_for_ties_and_large_numbers():
    rng = np.random.default_rng(5)
    for scale in (1, 3, 1000, 2 ** 27):
        entries = rng.integers(-scale, scale + 1, (256, 4))
        points = rng.integers(-scale, scale + 1, (3000, 4))
        entry, distance = Codebook(entries).nearest(points)
        every = squared_distances(points, entries)
        assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()
