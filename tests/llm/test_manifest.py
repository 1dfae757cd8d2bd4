from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from burstline.llm.manifest import build_manifest, fold, tampering_digests

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def parents(nodes):
    return [digest("".join(nodes[i: i + 2])) for i in range(0, len(nodes), 2)]


def climb(nodes, at):
    """Root, and for each level the sibling before and after the node that holds place ``at``."""
    path = []
    while len(nodes) > 1:
        path.append((nodes[at - 1] if at % 2 else "", "".join(nodes[at + 1: at + 2]) if at % 2 == 0 else ""))
        nodes, at = parents(nodes), at // 2
    return nodes[0], path


def brute_force(rows):
    """Rebuilds the whole tree for every row."""
    rows = [r[:5] for r in rows]
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0], leaf(*r))) for lang in langs}
    leaves = {lang: [leaf(*r) for r in trees[lang]] for lang in langs}
    subroots = [climb(leaves[lang], 0)[0] for lang in langs]
    for i, lang in enumerate(langs):
        root, top = climb(subroots, i)
        for at, row in enumerate(trees[lang]):
            path = [*climb(leaves[lang], at)[1], *top]
            doc_id, text, _, source, n_chars = row
            changed = n_chars is not None and crc32(str(doc_id).encode()) % 7 == 0
            folded = leaf(doc_id, text, lang, source, n_chars + 1) if changed else leaves[lang][at]
            for before, after in path:
                folded = digest(before + folded + after)
            yield (doc_id, leaves[lang][at], subroots[i], root, digest("".join(map("".join, path))), folded, not changed)


def made_up_rows(n):
    rows = [(i * 37 % 1009, f"text {i} é", ["en", "en", "en", "de", None, "", "é", "ﬀ", "😀"][i % 9] if i % 5 else "en", None if i % 11 == 0 else "s",
             None if i % 6 == 0 else i, "x") for i in range(n)]
    return [*rows, (5000, None, "one", None, None, None), (5001, "", "en", "", 2 ** 63 - 1, None)]


@pytest.mark.parametrize("levels", [12, 2])
def test_equals_a_rebuilt_tree(spark, levels):
    """With blocks of 4 leaves, witnesses pass several levels of blocks."""
    rows = made_up_rows(300)
    rows += rows[7:9]
    got = tampering_digests(spark.createDataFrame(rows, SCHEMA).repartition(5), levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows))


@pytest.mark.parametrize("n", [0, 1, 2, 3, 5])
def test_small_trees(spark, n):
    rows = [(i, "a", "en", "s", 1, None) for i in range(n)]
    assert sorted(map(tuple, tampering_digests(spark.createDataFrame(rows, SCHEMA)).collect())) == sorted(brute_force(rows))


def test_other_tables_and_one_changed_row(spark):
    rows = spark.range(50).select(F.lit("all").alias("tree_key"), F.col("id").alias("row_id"), F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("leaf"),
                                  F.lit(3).alias("extra"))
    found = build_manifest(rows).withColumn("again", fold(F.col("leaf"), F.col("siblings")))
    assert found.where("again = root and extra = 3 and root = subroot").count() == 50
    wrong = found.withColumn("again", fold(F.sha2(F.lit(b"other"), 256), F.col("siblings")))
    assert wrong.where("again = root").count() == 0
