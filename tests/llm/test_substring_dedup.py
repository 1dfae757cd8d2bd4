import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from burstline.llm.repeats import Minimisers
from burstline.llm.substring_dedup import passage_digests, remove_repeated_passages

ODD = [(None, "a b"), (1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one")]


def expected(rows, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i: i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i: i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows(seed=5, window=35):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["", "é", "x", " y", "日本"])
    passages = [[word() for _ in range(rng.choice([window - 1, window, window + 9, 200]))] for _ in range(6)]
    rows = list(ODD)
    for doc_id in range(10, 90):
        parts = []
        for _ in range(rng.randrange(5)):
            parts += rng.choice(passages) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(120))]
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(parts)))
    rows += [(100, "again " * 300), (101, rows[20][1]), (102, rows[20][1])]
    return rows


def test_removal_matches_brute_force(spark):
    rows = made_up_rows()
    got = passage_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 35)


def test_hot_passage_is_removed_everywhere(spark):
    shared = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"{shared} own{i} " + " ".join(f"t{i}x{j}" for j in range(i % 50))) for i in range(1500)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.n_removed for r in got.collect()} == {40}


def test_empty_table_and_extra_columns(spark):
    rows = [(1, "x y", 5, "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, key_a int, ranges string")
    assert passage_digests(table).count() == 1
    assert passage_digests(table.where("false")).count() == 0


def patterned_words():
    """Two made-up words of two letters that a polynomial over 64 bits can't tell apart."""
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_long_patterned_words_differ(spark):
    words = [f"w{i}" for i in range(34)]
    rows = [(i, " ".join([*words, last])) for i, last in enumerate(patterned_words())]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.n_removed for r in got] == [0, 0]
    same = remove_repeated_passages(spark.createDataFrame([rows[0], (2, rows[0][1])], "doc_id long, text string")).collect()
    assert [r.n_removed for r in same] == [35, 35]


def test_a_phrase_said_again_and_again_is_one_entry_for_each_different_window():
    units = np.tile(np.array([3, 8], dtype=np.uint64), 500)
    found = Minimisers(units, np.array([0, 1000]), 35, 5)
    begin, columns = found.hot_runs(np.unique(found.smallest))
    assert begin.tolist() == [0] and columns["size"].tolist() == [966]
    assert sorted((w["first"], w["last"]) for w in columns["windows"].to_pylist()[0]) == [(0, 964), (1, 965)]


@pytest.mark.parametrize("gap", [0, 20, 34, 35, 36, 50])
def test_hot_windows_match_brute_force(spark, monkeypatch, gap):
    """All minimisers are hot; one window recurs within a text after words of its own."""
    monkeypatch.setattr("burstline.llm.repeats.hot_bar", lambda total: 1)
    passage = ["a"] * 5 + [f"p{i}" for i in range(25)] + ["a"] * 5
    between = [x for i in range(gap // 5 + 1) for x in ["a"] * 5 + [f"own{i}"]][:gap]
    rows = [*made_up_rows(seed=gap), (200, " ".join(passage + between + passage)), (201, " ".join(["x", *passage, "y"]))]
    got = passage_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows, 35)
