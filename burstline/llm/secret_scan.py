"""Secrets in texts: fixed patterns, and strings that look random rather than like names.

Two Markov models of characters are counted, one from random strings and one from the ordinary identifiers of
all documents. A candidate string is a secret if the log-likelihood ratio of the two, summed over its character
pairs, is high. Only DataFrame functions are used.

Spans count code points, with the end exclusive. A null text is empty and has no spans. Spans of different
kinds may overlap; a model span never overlaps a pattern span.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (kind, pattern, group that is measured, least length of the group). Shorter matches are dropped.
PATTERNS = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]
#: The same patterns with the least length in them, as far as it is one of the whole match.
LIKELY_SECRETS = [PATTERNS[0][1], "AKIA[A-Z0-9]{14,}", "[0-9a-f]{16,}"]
MODEL_KIND = "random"
#: Strings worth scoring: 20 or more signs with both letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_-]{7,}"
LEAST_RATIO = 12.0
BACKOFF = 8
RANDOM_STRINGS = 80000
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
#: Spans are collected and compared in chunks of so many, so that a text full of them takes no quadratic time.
CHUNK = 256


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once: one that a lambda refers to may be computed for every element."""
    return F.transform(F.array(value), use)[0]


def _chunks(items: Column) -> Column:
    """An array in pieces of ``CHUNK`` elements; an empty one has one empty piece."""
    pieces = lambda whole: F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(CHUNK)), lambda i: F.slice(whole, i, CHUNK))
    return _once(items, pieces)


def _found(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Spans of the leftmost non-overlapping matches, those too short left out afterwards."""
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["before"])
        end = start + F.coalesce(F.length(match["whole"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                                match["whole"].alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(match["part"]) >= least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))


    def add_chunk(state: Column, chunk: Column) -> Column:
        found = F.aggregate(chunk, F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans")), step)
        return _once(found, lambda f: F.struct(f["at"].alias("at"), F.concat(state["chunks"], F.array(f["spans"])).alias("chunks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("chunks"))
    spans = F.aggregate(_chunks(matches), start, add_chunk, lambda state: F.flatten(state["chunks"]))
    # A cheap test first: most texts have no match that is long enough.
    likely = pattern[:-1] + f"{{{least - 4 * (kind == 'access')},}}" if group == 0 and pattern.endswith("+") else pattern
    return F.when(text.rlike(likely), spans).otherwise(F.array().cast(SPANS))


def learn_character_ratio(samples: DataFrame) -> dict[str, float]:
    """Log ratio of each character pair in random strings to ordinary ones, from (value, random) rows.

    Characters outside ASCII are left out, so at most 2 * 128**2 counts reach the driver.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))
    counts = (samples.where("length(value) > 1 and random is not null").select("random", F.explode(pairs).alias("pair"))
              .where(r"pair rlike '^[\\x21-\\x7E]{2}$'").groupBy("random", "pair").count().collect())
    alphabet = sorted({c for _, pair, _ in counts for c in pair})
    size = len(alphabet)
    code = {c: i for i, c in enumerate(alphabet)}
    seen = np.zeros((2, size, size))
    for random, pair, count in counts:
        seen[int(random), code[pair[0]], code[pair[1]]] = count
    # Pairs never seen fall back on how common their second character is.
    second = (seen.sum(axis=1) + 0.5) / (seen.sum(axis=(1, 2)) + 0.5 * size)[:, None]
    chance = (seen + BACKOFF * second[:, None, :]) / (seen.sum(axis=2, keepdims=True) + BACKOFF)
    ratio = np.log(chance[1] / chance[0])
    return {a + b: float(ratio[code[a], code[b]]) for a in alphabet for b in alphabet}


def labelled_strings(documents: DataFrame) -> DataFrame:
    """(value, random): the distinct identifiers of all documents, and ``RANDOM_STRINGS`` random strings.

    Strings that may be secrets or encoded data are cut out first, and each identifier counts once, so that
    neither they nor one large source shape what counts as ordinary. The random strings are hashes in the two
    usual spellings, base 64 and hexadecimal.
    """
    text = F.regexp_replace(F.col("text").cast("string"), "|".join([CANDIDATE, *LIKELY_SECRETS]), " ")
    names = documents.select(F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))).alias("value")).distinct()
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = documents.sparkSession.range(RANDOM_STRINGS).select(
        F.when(F.col("id") % 4 == 0, digest).otherwise(F.base64(F.unhex(digest))).alias("value"), F.lit(True).alias("random"))
    return names.select("value", F.lit(False).alias("random")).unionByName(random)


def _ratio(value: Column, ratios: dict[str, float]) -> Column:
    table = [0.0] * (1 << 14)
    for pair, ratio in ratios.items():
        table[ord(pair[0]) << 7 | ord(pair[1])] = round(ratio, 4)
    known = F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1)))
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                       lambda total, i: total + F.get(known, code(i) * 128 + code(i + 1)))


def _with_spans(rows: DataFrame, text: str, ratios: dict[str, float], base: str, spans: str) -> DataFrame:
    """Add the pattern spans and all spans of a text column, each sorted by start, then kind."""
    found = F.array_sort(F.concat(*(_found(F.col(text), i, *p) for i, p in enumerate(PATTERNS))))
    likely = f"{spans}_likely"
    rows = rows.withColumn(base, found).withColumn(likely, _found(F.col(text), len(PATTERNS), MODEL_KIND, CANDIDATE, 0, 20))
    meet = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    # The pattern spans in chunks, with what each chunk reaches over.
    near = F.transform(_chunks(F.col(base)), lambda some: F.struct(
        F.array_min(F.transform(some, lambda b: b["start"])).alias("start"), F.array_max(F.transform(some, lambda b: b["end"])).alias("end"),
        some.alias("spans")))
    apart = lambda near: F.filter(likely, lambda s: ~F.exists(near, lambda some: F.coalesce(meet(some, s), F.lit(False)) & F.exists(
        some["spans"], lambda b: meet(b, s))))
    fresh = _once(near, apart)
    model = F.when(F.size(likely) > 0, F.filter(fresh, lambda s: _ratio(s["value"], ratios) >= LEAST_RATIO)).otherwise(F.col(likely))
    return rows.withColumn(spans, F.array_sort(F.concat(base, model))).drop(likely)


def find_secrets(documents: DataFrame, ratios: dict[str, float]) -> DataFrame:
    """(doc_id, text, base, spans): pattern spans, and those with the model's, each sorted by start, then kind."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return _with_spans(documents.select("doc_id", text.alias("text")), "text", ratios, "base", "spans")


def with_redacted_text(documents: DataFrame, ratios: dict[str, float]) -> DataFrame:
    """The documents with all their columns and every secret in ``text`` replaced; null texts stay null."""
    columns = documents.columns
    rows = documents.withColumn("secret_scan_text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = _with_spans(rows, "secret_scan_text", ratios, "secret_scan_base", "secret_scan_spans")
    clean = F.when(F.size("secret_scan_spans") > 0, redacted(F.col("text"), F.col("secret_scan_spans"))).otherwise(F.col("text"))
    return rows.withColumn("text", clean).select(*columns)


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans share one."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when((span["start"] >= state["at"]), F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, state, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(documents: DataFrame, ratios: dict[str, float]) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): counts and spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents, ratios).select(
        "doc_id", *(count(kind) for kind, *_ in PATTERNS), F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
