"""Byte-pair encoding as a streaming transducer with bounded lookahead, and incremental decoding.

Whether a merge happens depends on the text after it only as far as a chain of earlier-ranked merges can
reach. ``BytePairCoder`` computes the longest such reach of the merge list, its sufficient lookahead. The
encoder reads a piece of text bit by bit and emits a token once it ends that far before the end of what has
been read: no later byte can change it. What remains is at most the lookahead and one block, so memory
stays constant however long a piece without white space is. Frequent short pieces are remembered in a cache
of bounded size.

Decoding feeds each token's bytes to a state machine that holds back an incomplete character.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline.llm.session import prepare

#: The split pattern of byte-level vocabularies: contractions, letters, numbers, other signs, white space.
PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
CACHE_PIECES = 1 << 19
BLOCK_BYTES = 256
PIECE_CHUNK = 1 << 13
_NO_RULE = 1 << 62


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, mapped back to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCoder:
    """Encoder and decoder for the contents of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        alphabet = byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        vocabulary = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", []) if t["special"]}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.bytes_of = {i: t.encode() for t, i in self.special.items()} | {
            i: as_bytes(t) for t, i in vocabulary.items() if t not in self.special}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in parts["model"]["merges"]]
        self._first = [vocabulary[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        # A pair of tokens, packed in one number, leads to its rule: rank, then the merged token.
        self._rules = {a << 32 | b: rank << 32 | token for rank, (a, b, token) in enumerate(merges)}
        self.lookahead = self._sufficient_lookahead(merges)
        self._cache: dict[str, tuple[int, ...]] = {}

    def _sufficient_lookahead(self, merges: list[tuple[int, int, int]]) -> int:
        """How many bytes after a token can still decide whether it stands.

        A token is taken apart from the right if one of its right ends was merged with what follows by an
        earlier rule. ``reach[t]`` is the furthest such a merge with left part t looks, over the rules so far.
        """
        ends: dict[int, tuple[int, ...]] = {i: (i,) for i in self._first}  # right ends, the token itself first
        reach: dict[int, int] = {}
        for left, right, token in merges:
            ends.setdefault(token, (token, *ends[right]))
            own = len(self.bytes_of[right]) + max(reach.get(end, 0) for end in ends[right])
            reach[left] = max(reach.get(left, 0), own)
        return max(max(reach.get(end, 0) for end in all_ends) for all_ends in ends.values())

    def _merge(self, data: bytes) -> list[int]:
        """Apply the merge list to a short byte string: always the earliest rule, leftmost first."""
        rule = self._rules.get
        tokens = [self._first[b] for b in data]
        rules = [rule(a << 32 | b, _NO_RULE) for a, b in zip(tokens, tokens[1:], strict=False)]
        while rules:
            best = min(rules)
            if best == _NO_RULE:
                break
            i = rules.index(best)
            tokens[i: i + 2] = [merged] = [best & 0xFFFFFFFF]
            del rules[i]
            if i < len(rules):
                rules[i] = rule(merged << 32 | tokens[i + 1], _NO_RULE)
            if i:
                rules[i - 1] = rule(tokens[i - 1] << 32 | merged, _NO_RULE)
        return tokens

    def encode_piece(self, blocks: Iterable[bytes]) -> Iterator[int]:
        """Tokens of one piece that arrives in blocks, each emitted as soon as it is stable."""
        held = b""
        for block in blocks:
            held += block
            if len(held) > self.lookahead + BLOCK_BYTES:
                done = 0
                for token in self._merge(held):
                    if done + len(self.bytes_of[token]) + self.lookahead > len(held):
                        break
                    done += len(self.bytes_of[token])
                    yield token
                held = held[done:]
        yield from self._merge(held)

    def _look_up(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if len(data) > BLOCK_BYTES:
            return tuple(self.encode_piece(data[i: i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)))
        if len(self._cache) >= CACHE_PIECES:
            for old in list(islice(self._cache, CACHE_PIECES // 2)):
                del self._cache[old]
        tokens = self._cache[piece] = tuple(self._merge(data))
        return tokens

    def encode(self, text: str) -> Iterator[list[int]]:
        """Token ids of a text, in chunks. Special tokens' strings become their ids."""
        at = 0
        for found in self._special.finditer(text):
            yield from self._encode_plain(text[at: found.start()])
            yield [self.special[found.group()]]
            at = found.end()
        yield from self._encode_plain(text[at:] if at else text)

    def _encode_plain(self, text: str) -> Iterator[list[int]]:
        known, look_up = self._cache.get, self._look_up
        pieces = (m.group() for m in PIECES.finditer(text)) if len(text) > PIECE_CHUNK else iter(PIECES.findall(text))
        while some := list(islice(pieces, PIECE_CHUNK)):
            yield list(chain.from_iterable([known(piece) or look_up(piece) for piece in some]))

    def decode(self, chunks: Iterable[list[int]]) -> Iterator[str]:
        """The text of token ids that arrive in chunks; bytes that are no valid text become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, ids)))
        yield machine.decode(b"", final=True)


def _coder(spark, tokenizer_file: str):
    """A function that gives each worker one coder; the file is read once, on the driver."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    made: list[BytePairCoder] = []

    def get() -> BytePairCoder:
        if not made:
            made.append(BytePairCoder(definition.value))
        return made[0]

    return get


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, tokens array<int>) of every whole text; null is empty."""
    prepare(documents.sparkSession)
    coder = _coder(documents.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [list(chain.from_iterable(coder().encode(t or ""))) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "tokens": pa.array(tokens, pa.list_(pa.int32()))})

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, text) of token ids (doc_id, tokens); null is empty."""
    prepare(encoded.sparkSession)
    coder = _coder(encoded.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["".join(coder().decode([ids.as_py() or []])) for ids in batch.column("tokens")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "tokens").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")


def token_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): encodes, decodes again and keeps only digests."""
    encoded = encode_texts(documents, tokenizer_file)
    prepare(documents.sparkSession)
    coder = _coder(documents.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for tokens in batch.column("tokens"):
                ids = tokens.values.to_numpy().tolist() if tokens.values is not None else []
                counts.append(len(ids))
                ids_digests.append(sha256(",".join(map(str, ids)).encode()).hexdigest())
                whole = sha256()
                for part in coder().decode(ids[i: i + PIECE_CHUNK] for i in range(0, len(ids), PIECE_CHUNK)):
                    whole.update(part.encode())
                text_digests.append(whole.hexdigest())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts, pa.int64()),
                                   "ids_sha256": pa.array(ids_digests, pa.string()),
                                   "decoded_sha256": pa.array(text_digests, pa.string())})

    return encoded.mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, "
                                   "n_tokens long, ids_sha256 string, decoded_sha256 string")
