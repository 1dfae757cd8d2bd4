import hashlib
import os
import random
import sys
from base64 import b64decode

import pyarrow as pa
import pytest
import tiktoken

from burstline.llm import relational_bpe
from burstline.llm.relational_bpe import RelationalCoder, decode_tokens, encode_texts, round_trip_digests

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", " ", "Hello world's  end\n\n x", "a" * 30001, "ab-" * 1500, "=" * 1000 + "-" * 999, "\0\x85　 \x1c a",
         "é日本語 <|endoftext|> naïve", "\t\t\tif (x == 10000) {\r\n", "'re 's'S don't", "👩‍👩‍👧 ① ½ ٣", "สวัสดีครับ" * 300, " " * 5000]


@pytest.fixture(scope="module")
def library():
    with open(FILE, "rb") as file:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def coder():
    with open(FILE, "rb") as file:
        return RelationalCoder(file.read())


def made_up_texts():
    rng = random.Random(1)
    for _ in range(400):
        letters = rng.choice(["ab ", "aab", "etaoin ", "-= \n", "กาx", "0123 .,", "the on it "])
        yield "".join(rng.choice(letters) for _ in range(rng.randrange(700)))


def test_tokens_equal_the_public_library(spark, library):
    rows = [*enumerate([*TEXTS, *made_up_texts()]), (3, "an id that occurs twice")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, tokens string")
    want = sorted((i, library.encode_ordinary(t or "")) for i, t in rows)
    encoded = encode_texts(table, FILE)
    assert sorted((r.doc_id, r.tokens) for r in encoded.collect()) == want
    assert sorted((r.doc_id, bytes(r.data)) for r in decode_tokens(encoded, FILE).collect()) == sorted((i, (t or "").encode()) for i, t in rows)
    digests = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in round_trip_digests(table, FILE).collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert digests == {(i, len(ids), sha(",".join(map(str, ids)).encode()), sha(library.decode_bytes(ids))) for i, ids in want}
    assert round_trip_digests(table.where("false"), FILE).count() == 0


def test_every_character_is_split_like_the_library(coder, library):
    characters = [chr(c) for c in (*range(0x3100), *range(0x3100, 0xD800, 31), *range(0xE000, sys.maxunicode + 1, 31))]
    texts = [f"a{c}1{c} {c}" for c in characters]
    got = coder.encode(texts).to_pylist()
    assert [hex(ord(c)) for c, t, ids in zip(characters, texts, got, strict=True) if ids != library.encode_ordinary(t)] == []


def test_every_token_is_its_own_encoding(coder, library):
    """Holds for words that the vocabulary contains whole and for those that it puts together."""
    texts = [library.decode([i]) for i in range(library.n_vocab)]
    assert coder.encode(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]


def test_slices_and_a_forgotten_cache_change_nothing(coder, library, monkeypatch):
    texts = [*TEXTS, *made_up_texts()]
    monkeypatch.setattr(relational_bpe, "SLICE_PIECES", 1000)
    monkeypatch.setattr(relational_bpe, "KNOWN_WORDS", 500)
    got = coder.encode(texts)
    assert got.to_pylist() == [library.encode_ordinary(t or "") for t in texts]
    assert coder.decode(got) == [(t or "").encode() for t in texts]


def test_memory_is_bounded_by_the_characters_learned_at_once(library, monkeypatch):
    with open(FILE, "rb") as file:
        coder = RelationalCoder(file.read())
    assert coder.decode(coder.encode([])) == []
    monkeypatch.setattr(relational_bpe, "LEARNED_CHARACTERS", 1000)
    learned, learn = [], coder._learn
    monkeypatch.setattr(coder, "_learn", lambda words: (learned.append(sum(map(len, words))), learn(words)))
    texts = [f"w{i}x{i * i}" for i in range(3000)] + ["long" * 700, "after"]
    assert coder.encode(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert len(learned) > 10 and max(learned) <= 2800 + 1000


def test_known_words_are_not_contracted_again(coder, library, monkeypatch):
    learned, learn = [], coder._learn
    monkeypatch.setattr(coder, "_learn", lambda words: (learned.extend(words), learn(words)))
    texts = ["zqa zqb zqa", " zqb" * 50, "zqa zqc zqb"]
    for _ in range(2):
        assert coder.encode(texts).to_pylist() == [library.encode_ordinary(t) for t in texts]
    assert sorted(learned) == sorted({*learned}) and {" zqb", " zqc"} <= {*learned}


def test_a_step_contracts_without_joining_neighbours(coder):
    """Steps read a token's neighbour from the next row: one join finds merges, one the smallest rank of each word."""
    coder.encode(["a made-up wordzqx"])  # makes the merge table
    row = {"word": pa.array([0], pa.int32()), "place": pa.array([0]), "token": pa.array([0], pa.int32())}
    coder.database.register("start", pa.table(row))
    plan = coder.database.sql("explain " + relational_bpe.CONTRACTION).fetchall()[0][1]
    assert plan.lower().replace("_", " ").count("hash join") == 2
