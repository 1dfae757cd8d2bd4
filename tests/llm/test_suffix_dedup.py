import hashlib
import random
from collections import Counter

from burstline.llm.suffix_dedup import byte_digests, repeated_byte_ranges
from burstline.llm.suffix_merge import common_prefix, merge_runs, neighbour_prefixes
from burstline.llm.text_arrays import with_row_keys


def expected(rows, window=200):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i: i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts, strict=True):
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if seen[t[i: i + window]] > 1:
                gone[i: i + window] = b"\1" * window
        spans = sum(1 for i, x in enumerate(gone) if x and (not i or not gone[i - 1]))
        kept = bytes(b for b, x in zip(t, gone, strict=True) if not x)
        out.append((doc_id, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_merge_keeps_order_and_prefixes():
    rng = random.Random(3)
    pool = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(9))) for _ in range(300)]
    runs = [sorted(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(11)]
    got = list(merge_runs([(run, neighbour_prefixes(run)) for run in runs]))
    merged = [runs[r][i] for r, i, _ in got]
    assert merged == sorted(x for run in runs for x in run)
    assert [k for *_, k in got][1:] == [common_prefix(a, b, 0) for a, b in zip(merged, merged[1:], strict=False)]


def test_removal_matches_brute_force(spark):
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("abcdefgh é日\0") for _ in range(n))
    passages = [text(n) for n in (150, 199, 200, 201, 260, 900)]
    rows = [(None, "x"), (1, None), (2, ""), (3, "short"), (3, "short"), (4, "a" * 900), (5, "ab" * 700)]
    for doc_id in range(10, 70):
        parts = [rng.choice(passages) if rng.random() < 0.6 else text(rng.randrange(400)) for _ in range(rng.randrange(5))]
        rows.append((doc_id, "".join(parts)))
        if parts and rng.random() < 0.3:  # a near copy: one character changed
            whole = "".join(parts)
            at = rng.randrange(len(whole) or 1)
            rows.append((doc_id + 100, whole[:at] + "#" + whole[at + 1:]))
    got = byte_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_hot_string_is_removed_everywhere(spark):
    shared = "".join(chr(97 + i * i % 23) for i in range(230)) + "!"
    rows = [(i, f"{shared}own {i} " + chr(98 + i % 20) * (i % 50)) for i in range(1500)]
    got = byte_digests(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_near_copies_make_few_ranges(spark, monkeypatch):
    """All minimisers are hot; made-up near copies share most windows, but hardly any run of them as a whole."""
    monkeypatch.setattr("burstline.llm.repeats.hot_bar", lambda total: 1)
    rng = random.Random(2)
    shared = "".join(rng.choice("abcdefgh") for _ in range(1500))
    rows = []
    for i in range(60):
        at = sorted(rng.sample(range(1500), 3))
        rows.append((i, "".join(chr(0x41 + rng.randrange(26)) if j in at else c for j, c in enumerate(shared))))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, byte_digests(documents).collect()), key=str) == expected(rows)
    texts = [text for _, text in rows]
    seen = Counter(t[i: i + 200] for t in texts for i in range(1301))
    repeated = sum(n for n in seen.values() if n > 1)
    assert repeated_byte_ranges(with_row_keys(documents)).count() < repeated / 5


def test_empty_table(spark):
    assert byte_digests(spark.createDataFrame([], "doc_id long, text string, start int")).count() == 0
