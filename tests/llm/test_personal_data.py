import hashlib
import random
import re
import time

from burstline.llm.personal_data import (
    KINDS, Covered, Region, learn_personal_data, learn_spans, luhn, pattern_spans, personal_data_digests,
)

# All addresses and numbers here are made up for the test.
TEXTS = [
    None, "", "plain words", "mail ann.b+c@mail.example.org, or é@x.y a@b a@b.c%d@e.f @x.y a@@b.c", "10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8 1.2.3",
    "4111 1111 1111 1111 or 4111-1111-1111-1112 and 41111111111111110", "+1 (212) 555-0100 +12 +1234567 +99 1234 5678 90 12345678",
    "日本 +44 20 7946 0958", "0000000000000000 x 1.1.1.0001", "0" * 5000 + ".1.1.1", "0" * 4000 + "7.1.1.0",
]


def expected(text):
    text, out = text or "", []
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p.lstrip("0") or 0) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 8 <= len(d) <= 15)}
    for kind, (pattern, good) in rules.items():
        out += [(kind, *m.span()) for m in re.finditer(pattern, text) if good(m[0], re.sub(r"[^0-9]", "", m[0]))]
    return out


def test_patterns_match_brute_force():
    rng = random.Random(9)
    texts = TEXTS + ["".join(rng.choice("ab1@.-+ 2%é(") for _ in range(60)) for _ in range(3000)]
    texts += ["".join(rng.choice("0123456789.- ") for _ in range(50)) for _ in range(500)]
    for text in texts:
        assert [(KINDS[k], a, b) for k, a, b in pattern_spans(text or "")] == expected(text), text


def test_luhn():
    assert luhn("4111111111111111")
    assert not luhn("4111111111111112")


def made_up_texts(rng, count):
    word = lambda: "".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9)))
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    things = [lambda: f"{word()}{number(2)}@{word()}.example.com", lambda: f"+1 ({number(3)}) 555-{number(4)}",
              lambda: f"{rng.randrange(256)}.{rng.randrange(256)}.0.{rng.randrange(256)}", lambda: f"in {1900 + rng.randrange(120)}",
              lambda: f"{number(3)} pages", lambda: "4111 1111 1111 1111"]
    # A word follows each number: the patterns take neighbouring numbers for one.
    return [" ".join(f"{rng.choice(things)()} {word()}" if rng.random() < 0.1 else word() for _ in range(60)) for _ in range(count)]


def test_field_learns_spans_and_leaves_plain_numbers():
    rng = random.Random(2)
    weights = learn_spans(made_up_texts(rng, 150))
    right = wrong = missed = 0
    for text in made_up_texts(rng, 60):
        region = Region(text, 0, len(text))
        found, truth = set(region.best(region.scores(weights))), set(pattern_spans(text))
        right, wrong, missed = right + len(found & truth), wrong + len(found - truth), missed + len(truth - found)
    assert right > 150
    assert wrong + missed < 0.05 * right


def test_digests_and_empty_table(spark):
    table = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in personal_data_digests(table).collect():
        spans = expected(TEXTS[row.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert [row[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
        assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
    assert personal_data_digests(table.where("false")).count() == 0


def test_texts_full_of_numbers_do_not_crowd_out_other_kinds(spark):
    # The logs are made up for the test, as are the addresses and numbers.
    rng = random.Random(3)
    logs = ["\n".join(f"step {rng.randrange(10**6)} done" for _ in range(700)) for _ in range(60)]
    table = spark.createDataFrame(list(enumerate(logs + made_up_texts(rng, 100))), "doc_id long, text string")
    weights = learn_personal_data(table)
    found, truth = set(), set()
    for n, text in enumerate(made_up_texts(rng, 60)):
        region = Region(text, 0, len(text))
        found |= {(n, *s) for s in region.best(region.scores(weights))}
        truth |= {(n, *s) for s in pattern_spans(text)}
    for kind in range(len(KINDS)):
        mine = {s for s in truth if s[1] == kind}
        assert len(mine & found) > 0.9 * len(mine), KINDS[kind]


def test_long_lines_take_time_in_proportion(spark):
    # One made-up line of a megabyte, full of made-up addresses and numbers.
    rng = random.Random(8)
    line = " ".join(made_up_texts(rng, 2500))
    table = spark.createDataFrame([(1, line), (2, "a1" * 300_000)], "doc_id long, text string")
    start = time.time()
    got = {r.doc_id: r for r in personal_data_digests(table).collect()}
    assert time.time() - start < 120
    assert len(line) > 800_000 and got[1].n_email == sum(k == "email" for k, *_ in expected(line))


def test_overlap_by_bisection():
    rng = random.Random(7)
    for _ in range(300):
        spans = [(0, a, a + rng.randrange(1, 9)) for a in rng.sample(range(40), rng.randrange(6))]
        taken = Covered(spans)
        for a in range(45):
            assert taken.meets(a, a + 3) == any(b < a + 3 and a < c for _, b, c in spans)
