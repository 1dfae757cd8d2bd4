import hashlib
import random
import re

from burstline.llm.decontamination import contamination_digests, find_benchmark_passages


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(documents, benchmark, window=13):
    out = []
    items = [(i, w, min(len(w), window)) for i, t in benchmark if (w := words(t))]
    for doc_id, text in documents:
        mine, hit, found = words(text), set(), set()
        for item, theirs, n in items:
            grams = {tuple(theirs[i: i + n]) for i in range(len(theirs) - n + 1)}
            for i in range(len(mine) - n + 1):
                if tuple(mine[i: i + n]) in grams:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(mine), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(mine)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(6)
    word = lambda: rng.choice(["The", "of", "é", "É", "x1", "zeta", "日"]) if rng.random() < 0.6 else f"w{rng.randrange(400)}"
    benchmark = [(i, " ".join(word() for _ in range(rng.choice([1, 2, 12, 13, 14, 40])))) for i in range(10, 40)]
    benchmark += [(1, None), (2, "?!"), (3, "of the"), (10, benchmark[0][1]), (11, "a second text of one item")]
    documents = [(None, "of THE."), (1, None), (2, ""), (3, "zeta"), (3, "zeta")]
    for i in range(10, 120):
        parts = []
        for _ in range(rng.randrange(6)):
            text = rng.choice(benchmark[:30])[1].split()
            cut = rng.randrange(len(text)) if rng.random() < 0.3 else 0
            parts += text[cut:] if rng.random() < 0.5 else [word() for _ in range(rng.randrange(60))]
        documents.append((i, rng.choice([" ", ", ", "\n-"]).join(parts)))
    return documents, benchmark


def test_hits_match_brute_force(spark):
    documents, benchmark = made_up_rows()
    tables = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    got = contamination_digests(*tables).drop("near_items").collect()
    assert sorted(map(tuple, got), key=str) == expected(documents, benchmark)


def test_proximity_match_and_empty_tables(spark):
    item = " ".join(f"w{i}" for i in range(20))
    documents = spark.createDataFrame([(1, item.replace("w9 ", "other ")), (2, "w1 w2 w3")], "doc_id long, text string").selectExpr("*", "1 as words")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in find_benchmark_passages(documents, benchmark).collect()}
    assert (got[1].items, got[1].near_items, got[1].n_hit) == ([], ["7"], 0)
    assert got[2].near_items == []
    assert contamination_digests(documents.where("false"), benchmark).count() == 0
    assert contamination_digests(documents, benchmark.where("false")).where("not contaminated").count() == 2


def test_proximity_matches_where_changed_words_occur_elsewhere(spark):
    # All texts are made up for the test. The filler makes the changed words the rarest ones that documents have.
    rng = random.Random(4)
    items = [(i, [f"w{i}x{n}" for n in range(size)]) for i, size in enumerate([1, 4, 5, 13, 20, 25, 26, 40])]
    documents, near = [], {}
    for i, item in items:
        may_miss = len(item) // 5
        for missed in {0, min(1, may_miss), may_miss, may_miss + 1}:
            places = [len(item) // 2] if missed == 1 else rng.sample(range(len(item)), missed)
            near[len(documents)] = [str(i)] if missed <= may_miss else []
            documents.append(" ".join("other" if n in places else word for n, word in enumerate(item)))
            filler = " ".join(f"{word} apart" for n, word in enumerate(item) if n not in places)
            documents += [" ".join(item[n] for n in places), filler, filler]
    tables = (spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string"),
              spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string"))
    got = {r.doc_id: r.near_items for r in find_benchmark_passages(*tables).collect()}
    assert {doc_id: got[doc_id] for doc_id in near} == near


def test_proximity_match_without_its_rarest_word(spark):
    # The texts are made up for the test.
    item = [f"w{i}" for i in range(20)]
    copy = " ".join(item).replace("w9 ", "other ")
    documents = spark.createDataFrame([(1, copy), (2, copy), (3, "w9 alone")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.near_items for r in find_benchmark_passages(documents, benchmark).collect()}
    assert got == {1: ["7"], 2: ["7"], 3: []}
