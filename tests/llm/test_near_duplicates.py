import random
import re

import numpy as np

from burstline.llm import near_duplicates
from burstline.llm.near_duplicates import near_duplicate_groups, super_min_hash
from burstline.llm.text_arrays import mix


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i: i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent=80):
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    low = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        low[g] = min(low.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), low[g], doc_id == low[g]) for (doc_id, _), s, g in zip(rows, sets, group, strict=True))


def made_up_rows(seed=2):
    rng = random.Random(seed)
    word = lambda: rng.choice("bcdfg") + rng.choice("aeiouÉ") + rng.choice("lmnrst") + rng.choice(["", "x", "Y"])
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "É"), (7, "é")]
    for base in range(20):
        words = [word() for _ in range(rng.choice([3, 12, 40, 150]))]
        for copy in range(rng.choice([1, 2, 3, 40])):  # drifting copies: ends of a chain may be far apart
            rows.append((100 * base + copy + 10, " ".join(words)))
            if rng.random() < 0.8:
                words = [word() if rng.random() < 0.03 else w for w in words]
    rng.shuffle(rows)
    return rows


def test_groups_match_brute_force(spark):
    rows = made_up_rows()
    for size in (2, 5):
        got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size).collect()
        assert sorted(map(tuple, got)) == expected(rows, size)


def test_blocks_of_a_large_cluster_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 7)
    rows = made_up_rows(seed=12)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted(map(tuple, got)) == expected(rows, 2)


def test_signature_estimates_similarity():
    rng = np.random.default_rng(4)
    errors = []
    for _ in range(60):
        pool = mix(rng.integers(0, 1 << 62, 300).astype(np.uint64))
        a, b = super_min_hash(pool[:240]), super_min_hash(pool[60:])
        errors.append((a == b).mean() - 180 / 300)
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.045
    assert np.isfinite(super_min_hash(pool[:1])).all()


def test_empty_table_and_null_ids(spark):
    table = spark.createDataFrame([(None, "a b c"), (None, None), (3, "a b c")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicate_groups(table, 2).collect()), key=str) == [
        (3, 2, 3, True), (None, 0, None, True), (None, 2, 3, False)]
    assert near_duplicate_groups(table.where("false")).count() == 0


def test_long_patterned_words_differ(spark):
    """Made-up words of two letters that a polynomial over 64 bits can't tell apart."""
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word.upper())]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 1}
