"""Byte-pair encoding and decoding as queries over tables of tokens.

Each worker keeps a small in-memory database with the vocabulary, its merge table (every way in which two
tokens make a third), and remembers the words it has met. The distinct new words of a slice of documents become rows of
(word, place, token). A recursive query joins neighbouring rows with the merge table and contracts each
word's leftmost pair of minimum rank, until no pair of the word can merge. Pairs of the same rank in one word
are contracted in one step, from the left; a trained vocabulary ranks a token after its parts, so no
contraction can make an earlier pair out of them. A long run of one character thus takes a few steps.

Decoding joins tokens with the vocabulary and puts their bytes together by an ordered aggregation.

Spark splits the documents among tasks; a task works on slices of bounded size, whatever a text's length.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.session import prepare

#: The split pattern of the rank files: letters, numbers, contractions, other signs, white space. A piece that
#: starts with a letter or a number fits no other alternative, so the most frequent ones come first.
PIECES = regex.compile(r""" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SLICE_PIECES = 1 << 17
KNOWN_WORDS = 1 << 19
#: New words are contracted about this many characters at a time (a longer word whole), as each step holds several rows
#: for every character.
LEARNED_CHARACTERS = 1 << 18

MERGES = """
create table merges as
select l.token::bigint << 32 | r.token as pair, whole.token as merged
from vocabulary whole, unnest(range(2, length(whole.bytes), 2)) cut(place)
join vocabulary l on l.bytes = whole.bytes[:place] join vocabulary r on r.bytes = whole.bytes[place + 1:]
"""

#: ``start`` holds the bytes of words as tokens, by word and ``place`` (counted over all words). One thread keeps the rows of a
#: step in the order in which the step before gave them, so a token's neighbour is in the next row; joins need not keep it.
#: Among neighbouring pairs of the smallest rank, which overlap, every second one is contracted (``takes``).
CONTRACTION = """
with recursive contraction as (
    select word, place, token, false as done from start
    union all
    (with pairs as materialized (
        select l.word, l.place, l.token, m.merged
        from (select word, place, token, case when lead(word) over () = word
                                         then token::bigint << 32 | lead(token) over () end as pair
              from contraction where not done) l
        left join merges m on m.pair = l.pair),
    best as materialized (select word, min(merged) as merged from pairs group by word),
    marked as (
        select p.word, p.place, p.token, best.merged, coalesce(p.merged = best.merged, false) as fits
        from pairs p join best using (word) order by p.place),
    numbered as (select *, row_number() over () as i from marked),
    chosen as (
        select *, fits and (i - coalesce(max(i) filter (not fits) over (rows unbounded preceding), 0)) % 2 = 1 as takes
        from numbered),
    kept as (select *, coalesce(lag(takes) over (), false) as absorbed from chosen)
    select word, place, case when takes then merged else token end, merged is null from kept where not absorbed)
)
select word, list(token order by place) as tokens from contraction where done group by word
"""


class RelationalCoder:
    """Encoder and decoder for the contents of a rank file (lines of a token in base64 and its rank)."""

    def __init__(self, ranks: bytes):
        self.database = duckdb.connect(config={"threads": 1})
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        vocabulary = pa.table({"token": pa.array([int(rank) for _, rank in pairs], pa.int32()),
                               "bytes": pa.array([b64decode(token).hex() for token, _ in pairs])})
        self._query("create table vocabulary as select * from vocabulary_rows", vocabulary_rows=vocabulary)
        self._merges = False  # made by the first encoding: decoding needs none
        self._known: dict[str, bytes] = {}  # words met, with their tokens as 32-bit numbers
        self._of_byte = np.zeros(256, np.int32)
        for token, rank in pairs:
            if len(data := b64decode(token)) == 1:
                self._of_byte[data[0]] = int(rank)

    def _query(self, sql: str, **tables: pa.Table) -> duckdb.DuckDBPyRelation | None:
        for name, table in tables.items():
            self.database.register(name, table)
        return self.database.sql(sql)

    def _learn(self, texts: list[str]) -> None:
        """Contract distinct new words and remember their tokens."""
        if not self._merges:
            self.database.execute(MERGES)
            self._merges = True
        fresh = pa.table({"word": np.arange(len(texts), dtype=np.int32), "text": pa.array(texts, pa.string())})
        whole = self._query("select word, text, token from fresh left join vocabulary on bytes = lower(hex(text))",
                            fresh=fresh).to_arrow_table()
        start = self._bytes_as_tokens(whole.filter(pc.is_null(whole["token"])))
        found = self._query(f"""select text, coalesce(tokens, [token]) as tokens
                                from whole left join ({CONTRACTION}) using (word)""", start=start, whole=whole).to_arrow_table()
        tokens = found["tokens"].combine_chunks()
        data = tokens.flatten().to_numpy().astype(np.int32).tobytes()
        stops = (4 * np.cumsum(tokens.value_lengths().to_numpy())).tolist()
        self._known.update(zip(found["text"].to_pylist(), (data[a:b] for a, b in zip([0, *stops], stops, strict=False)), strict=True))

    def _tokens_of(self, words: list[str]) -> list[bytes]:
        """The tokens of each word, as 32-bit numbers."""
        found = list(map(self._known.get, words))
        if missing := [i for i, tokens in enumerate(found) if tokens is None]:
            fresh = list(dict.fromkeys(words[i] for i in missing))
            if len(self._known) + len(fresh) > KNOWN_WORDS:
                self._known = {word: tokens for word, tokens in zip(words, found, strict=True) if tokens is not None}
            part = np.cumsum(np.fromiter(map(len, fresh), np.int64, len(fresh))) // LEARNED_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(fresh)]
            for begin, end in pairwise(cuts):
                self._learn(fresh[begin:end])
            for i in missing:
                found[i] = self._known[words[i]]
        return found

    def _bytes_as_tokens(self, words: pa.Table) -> pa.Table:
        """Rows of the table ``start`` for words (word, text)."""
        data = [text.encode() for text in words["text"].to_pylist()]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        return pa.table({"word": np.repeat(words["word"].to_numpy(), lengths), "place": np.arange(lengths.sum()),
                         "token": self._of_byte[np.frombuffer(b"".join(data), np.uint8)]})

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The token ids of every text; null is empty."""
        counts, parts = np.zeros(len(texts), np.int64), [np.empty(0, np.int32)]
        for owners, pieces in _slices(texts):
            tokens = self._tokens_of(pieces)
            lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
            counts += np.bincount(owners, lengths, len(texts)).astype(np.int64)
            parts.append(np.frombuffer(b"".join(tokens), np.int32))
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), np.concatenate(parts))

    def decode(self, tokens: pa.ListArray) -> list[bytes]:
        """The bytes of every row of token ids; null is empty, and ids out of the vocabulary stand for nothing."""
        out = [bytearray() for _ in range(len(tokens))]
        owners = np.repeat(np.arange(len(tokens), dtype=np.int32), tokens.value_lengths().fill_null(0).to_numpy())
        ids = tokens.flatten()
        for at in range(0, len(ids), SLICE_PIECES):
            sequence = pa.table({"owner": owners[at: at + SLICE_PIECES], "token": ids[at: at + SLICE_PIECES],
                                 "place": np.arange(at, min(at + SLICE_PIECES, len(ids)))})
            # One thread adds up the rows in the order of the subquery, which is faster than sorting each group.
            rows = self._query("""select owner, string_agg(bytes, '') from (
                                      select owner, bytes from sequence join vocabulary using (token) order by place)
                                  group by owner""", sequence=sequence)
            for owner, data in rows.fetchall():
                out[owner] += bytes.fromhex(data)
        return list(map(bytes, out))


def _slices(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Pieces of all texts in order, ``SLICE_PIECES`` or a few more at a time, with the number of each one's text."""
    owners, pieces = [], []
    for i, text in enumerate(texts):
        found = (m.group() for m in PIECES.finditer(text)) if len(text or "") > SLICE_PIECES else iter(PIECES.findall(text or ""))
        while some := list(islice(found, SLICE_PIECES)):
            owners.append(np.full(len(some), i, np.int32))
            pieces += some
            if len(pieces) >= SLICE_PIECES:
                yield np.concatenate(owners), pieces
                owners, pieces = [], []
    if pieces:
        yield np.concatenate(owners), pieces


@lru_cache(maxsize=1)
def _coder(ranks: bytes) -> RelationalCoder:
    """The worker's coder, kept with its known words from one task to the next."""
    return RelationalCoder(ranks)


def encode_texts(documents: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, tokens array<int>) of every whole text, split by ``PIECES``, without special tokens.

    Null and empty texts have no tokens. Rows with equal ids are each encoded; other columns are ignored.
    """
    spark = documents.sparkSession
    prepare(spark)
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "tokens": _coder(ranks.value).encode(batch.column("text").to_pylist())})

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decode_tokens(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, tokens, data binary): the bytes that token ids (doc_id, tokens) stand for; null is empty."""
    spark = encoded.sparkSession
    prepare(spark)
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _coder(ranks.value).decode(batch.column("tokens"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "tokens": batch.column("tokens"),
                                   "data": pa.array(data, pa.binary())})

    return encoded.select("doc_id", "tokens").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, tokens array<int>, data binary")


def round_trip_digests(documents: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encodes, decodes again and keeps only digests."""
    return decode_tokens(encode_texts(documents, ranks_file), ranks_file).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))
