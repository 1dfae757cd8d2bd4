"""Personal data in texts: fixed patterns, and spans found by a semi-Markov conditional random field.

The field scores whole candidate spans, not single tokens: the span's shape, its digits, its check sum, and
what stands before and after it. Spans hold up to ``SPAN_TOKENS`` tokens. Dynamic programming over a region of
text chooses boundaries and types together. The weights are learned from pattern spans in a bounded sample
of texts, so the field finds what looks like them in other spellings.

Only regions around digits and ``@`` are read by the field, as a span of any type holds one of them. Pattern
spans always stay; spans of the field that overlap one are left out. Positions count code points, with the
end exclusive. A null text is empty and has no spans.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from heapq import nsmallest
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.session import prepare

KINDS = ("email", "ip", "card", "phone")
SPAN_TOKENS = 12
FEATURE_BITS = 14
FEATURES = 8
#: The field learns from so many texts with pattern spans of each kind, and as many without any, picked by hash.
KIND_TEXTS = 150
#: Of these it takes so many regions of each kind and without any, at most TEXT_REGIONS of them from one text.
KIND_REGIONS = 150
TEXT_REGIONS = 4
#: Longer regions are read in pieces of about this length.
REGION_CHARS = 2000
PASSES = 4
#: A span needs this log-odds lead over plain text.
LEAST_LEAD = 1.5
_LOCAL, _EMAIL = re.compile(r"[A-Za-z0-9._%+-]*$"), re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"\w+|[^\w\s]")
_BETWEEN_WORDS = re.compile(r"(?<=[^\W\d])\s+(?=[^\W\d])")
_CLUE = re.compile(r"[^\n]{0,24}[0-9@](?:[^\n]{0,24}[0-9@])*[^\n]{0,24}")
Span = tuple[int, int, int]  # kind's place in KINDS, start, end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether a number passes the check sum of payment cards."""
    total = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The leftmost non-overlapping matches of each kind's pattern, without those that fail its check."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        # The match can only start at the first local character of the run that ends at the sign.
        start = at
        while start > done and (text[start - 1] in "._%+-" or text[start - 1].isalnum() and text[start - 1].isascii()):
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            done = found.end()
            spans.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(len(d := p.lstrip("0")) <= 3 and int(d or 0) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


class Region:
    """The tokens of a piece of text and its candidate spans with their hashed features."""

    def __init__(self, text: str, begin: int, end: int):
        tokens = [m.span() for m in _TOKEN.finditer(text, begin, end)]
        self.size, self.segments, features = len(tokens), [], []
        clue = [any(c in "0123456789@" for c in text[a:b]) for a, b in tokens]
        for i, (start, _) in enumerate(tokens):
            if not (text[start].isalnum() or text[start] in "+("):
                continue
            seen = False
            for j in range(i, min(i + SPAN_TOKENS, len(tokens))):
                stop = tokens[j][1]
                if j > i and tokens[j][0] - tokens[j - 1][1] > 1:
                    break
                seen = seen or clue[j]
                if seen and text[stop - 1].isalnum():
                    self.segments.append((i, j + 1, start, stop))
                    features.append(self._features(text, start, stop, text[tokens[i - 1][0]: start] if i else ""))
        self.features = np.array(features, dtype=np.int64).reshape(len(self.segments), FEATURES)

    @staticmethod
    def _features(text: str, start: int, stop: int, before: str) -> list[int]:
        span = text[start:stop]
        digits = _digits(span)
        exact = re.sub("[0-9]+", lambda m: str(min(len(m[0]), 20)), re.sub("[^\\W\\d_]+", "a", span))
        loose = re.sub("[0-9]+", "9", re.sub("[\\w%+-]*[^\\W\\d_][\\w%+-]*", "a", span))
        parts = re.split("[^0-9]+", span.strip("+()"))
        edge = f"{text[start - 1: start].isalnum()}{text[start - 1: start]}|{text[stop: stop + 1]}"
        names = ("1", f"e{exact}", f"l{loose}", f"n{len(digits)}", f"s{len(digits) >= 12 and luhn(digits)}{len(span) - len(digits)}",
                 f"o{len(parts)}{all(p and len(p) < 4 and int(p) < 256 for p in parts)}", f"b{edge}", f"w{before.strip().lower()}"[:20])
        return [zlib.crc32(name.encode()) & ((1 << FEATURE_BITS) - 1) for name in names]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """[segment, kind]; a token outside all spans scores 0."""
        return weights[self.features].sum(axis=1) if len(self.segments) else np.zeros((0, len(KINDS)))

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """The probability of each segment and kind, over all ways to divide the region."""
        top = scores.max(axis=1, initial=-np.inf, keepdims=True)
        whole = (top[:, 0] + np.log(np.exp(scores - top).sum(axis=1))).tolist()
        ahead, behind = [0.0] * (self.size + 1), [0.0] * (self.size + 1)
        by_end: list[list[int]] = [[] for _ in range(self.size + 1)]
        by_start: list[list[int]] = [[] for _ in range(self.size + 1)]
        for n, (i, j, *_) in enumerate(self.segments):
            by_end[j].append(n)
            by_start[i].append(n)
        for j in range(1, self.size + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[self.segments[n][0]] + whole[n] for n in by_end[j])])
        for i in range(self.size - 1, -1, -1):
            behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[self.segments[n][1]] + whole[n] for n in by_start[i])])
        around = np.array([ahead[i] + behind[j] for i, j, *_ in self.segments]) - ahead[-1]
        return np.exp(scores + around[:, None])

    def best(self, scores: np.ndarray) -> list[Span]:
        """The best division of the region: its spans."""
        kinds, values = scores.argmax(axis=1).tolist(), (scores.max(axis=1) - LEAST_LEAD).tolist()
        total, chosen = [0.0] * (self.size + 1), [-1] * (self.size + 1)
        by_end: dict[int, list[int]] = {}
        for n, (_, j, *_) in enumerate(self.segments):
            if values[n] > 0:
                by_end.setdefault(j, []).append(n)
        for j in range(1, self.size + 1):
            total[j] = total[j - 1]
            for n in by_end.get(j, ()):
                if (value := total[self.segments[n][0]] + values[n]) > total[j]:
                    total[j], chosen[j] = value, n
        spans, j = [], self.size
        while j > 0:
            if (n := chosen[j]) >= 0:
                i, _, start, stop = self.segments[n]
                spans.append((kinds[n], start, stop))
                j = i
            else:
                j -= 1
        return spans


def _regions(text: str) -> Iterator[tuple[int, int]]:
    """The pieces of text around digits and ``@``. A long one ends between two words, if some stand together."""
    for clue in _CLUE.finditer(text):
        begin, last = clue.span()
        while last - begin > 2 * REGION_CHARS:
            between = _BETWEEN_WORDS.search(text, begin + REGION_CHARS, begin + 2 * REGION_CHARS)
            end = between.end() if between else begin + 2 * REGION_CHARS
            yield begin, end
            begin = end
        yield begin, last


class Covered:
    """Tells whether a span overlaps any of some others, by bisection."""

    def __init__(self, spans: list[Span]):
        spans = sorted(spans, key=lambda s: s[1:])
        self.starts, self.reach = [s[1] for s in spans], [0, *accumulate((s[2] for s in spans), max)]

    def meets(self, start: int, end: int) -> bool:
        return self.reach[bisect_left(self.starts, end)] > start


def _shortened(text: str) -> str:
    """The regions of a text that may be learned from, one a line, each of bounded length."""
    regions = [text[begin:end] for _, begin, end, _ in _sample_regions([text])]
    return "\n".join(region for region in regions if len(region) <= 2 * REGION_CHARS)


def _sample_regions(texts: list[str]) -> list[tuple[str, int, int, list[Span]]]:
    """(text, begin, end, pattern spans) of at most ``KIND_REGIONS`` regions of each kind and without any.

    They are picked by hash; a text gives its second region of a kind only after all texts gave their first.
    """
    found: list[list[tuple]] = [[] for _ in range(len(KINDS) + 1)]
    for number, text in enumerate(texts):
        spans = sorted(pattern_spans(text), key=lambda s: s[1:])
        starts, reach = [s[1] for s in spans], [0, *accumulate((s[2] for s in spans), max)]
        mine: list[list[tuple]] = [[] for _ in found]
        for clue in _CLUE.finditer(text):
            begin, last = clue.span()
            while begin < last:
                end = min(begin + REGION_CHARS, last)
                end = min(max(end, reach[bisect_left(starts, end)]), last)  # no span is cut
                held = spans[bisect_left(starts, begin): bisect_left(starts, end)]
                for kind in {s[0] for s in held} or {len(KINDS)}:
                    mine[kind].append((zlib.crc32(text[begin:end].encode()), number, begin, end, held))
                begin = end
        for kind, regions in enumerate(mine):
            found[kind] += enumerate(nsmallest(TEXT_REGIONS, regions))
    picked = {region[:4]: region[4] for regions in found for _, region in nsmallest(KIND_REGIONS, regions)}
    return [(texts[number], begin, end, spans) for (_, number, begin, end), spans in sorted(picked.items())]


def learn_spans(texts: list[str]) -> np.ndarray:
    """Fit the field's weights [feature, kind] on the pattern spans of a bounded sample of the texts' regions."""
    regions = []
    for text, begin, end, spans in _sample_regions(texts):
        truth = {(start, stop): kind for kind, start, stop in spans}
        region = Region(text, begin, end)
        gold = np.zeros((len(region.segments), len(KINDS)))
        for n, (_, _, start, stop) in enumerate(region.segments):
            if (start, stop) in truth:
                gold[n, truth[start, stop]] = 1
        regions.append((region, gold))
    weights, squares = np.zeros((1 << FEATURE_BITS, len(KINDS))), np.full((1 << FEATURE_BITS, len(KINDS)), 1e-3)
    for _ in range(PASSES):
        for region, gold in regions:
            if region.segments:
                slope = gold - region.expected(region.scores(weights))
                step = np.zeros_like(weights[:1]).repeat(region.features.size, axis=0) + np.repeat(slope, region.features.shape[1], axis=0)
                at, inverse = np.unique(region.features.ravel(), return_inverse=True)
                change = np.array([np.bincount(inverse, step[:, k], len(at)) for k in range(len(KINDS))]).T
                squares[at] += change ** 2
                weights[at] += 0.3 * change / np.sqrt(squares[at]) - 1e-4 * weights[at]
    return weights


def learn_personal_data(documents: DataFrame) -> np.ndarray:
    """Fit on ``KIND_TEXTS`` different texts of each kind and without any, picked by hash over all texts."""
    prepare(documents.sparkSession)
    text = F.col("text").cast("string")
    rows = documents.select(text.alias("text"), F.xxhash64(text).alias("pick")).where(F.col("text").rlike("[0-9@]"))

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        picks: list[set[int]] = [set() for _ in range(len(KINDS) + 1)]
        for batch in batches:
            for text, pick in zip(batch.column("text").to_pylist(), batch.column("pick").to_pylist()):
                for kind in {s[0] for s in pattern_spans(text)} or {len(KINDS)}:
                    picks[kind].add(pick)
            picks = [set(nsmallest(KIND_TEXTS, p)) for p in picks]
        pairs = [(kind, pick) for kind, p in enumerate(picks) for pick in p]
        yield pa.record_batch({"kind": pa.array([k for k, _ in pairs], pa.int32()), "pick": pa.array([p for _, p in pairs], pa.int64())})

    picks = rows.mapInArrow(smallest, "kind int, pick long").distinct().checkpoint()
    chosen = [r.pick for kind in range(len(KINDS) + 1) for r in picks.where(F.col("kind") == kind).orderBy("pick").limit(KIND_TEXTS).collect()]

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"text": pa.array(map(_shortened, batch.column("text").to_pylist()), pa.string()), "pick": batch.column("pick")})

    sample = rows.where(F.col("pick").isin(chosen)).mapInArrow(shorten, "text string, pick long").dropDuplicates(["pick"])
    return learn_spans([r.text for r in sample.orderBy("pick").collect()])


def find_personal_data(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, base, spans) for every whole text: arrays of (kind, start, end) sorted by kind, then start.

    ``base`` holds the pattern spans, ``spans`` those and the field's.
    """
    prepare(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def spans_of(text: str) -> tuple[list[Span], list[Span]]:
        base = pattern_spans(text)
        taken, fresh = Covered(base), []
        for begin, end in _regions(text):
            region = Region(text, begin, end)
            if region.segments:
                fresh += [s for s in region.best(region.scores(shared.value)) if not taken.meets(*s[1:])]
        return base, sorted(base + fresh)

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [spans_of(text or "") for text in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "base": pa.array([named(b) for b, _ in found], kind),
                                   "spans": pa.array([named(s) for _, s in found], kind)})

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    span = "array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, base {span}, spans {span}")


def personal_data_digests(documents: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): counts and spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(documents, learn_personal_data(documents)).select(
        "doc_id", *(count(kind) for kind in KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
