import hashlib
import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from burstline.llm.bpe import BytePairCoder, decode_tokens, encode_texts, token_digests

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "Hello world's  end\n\n x", "a" * 3000, "ab-" * 1500, "=" * 1000 + "-" * 999, "\0\x85　 \x1c a",
         "é日本語 <|endoftext|> naïve <|endoftext|>", "\t\t\tif (x == 10000) {\r\n", "'re 's'S don't", "👩‍👩‍👧 ① ½ ٣"]


@pytest.fixture(scope="module")
def coder():
    with open(FILE, encoding="utf-8") as file:
        return BytePairCoder(file.read())


def made_up_texts():
    rng = random.Random(1)
    for _ in range(400):
        letters = rng.choice(["ab ", "etaoin ", "-= \n", "กาx", "0123 .,", "the on it "])
        yield "".join(rng.choice(letters) for _ in range(rng.randrange(700)))


def test_tokens_equal_the_public_library(spark, coder):
    library = Tokenizer.from_file(FILE)
    rows = list(enumerate([*TEXTS, *made_up_texts()]))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.tokens for r in encode_texts(table, FILE).collect()}
    for doc_id, text in rows:
        assert got[doc_id] == library.encode(text or "", add_special_tokens=False).ids, repr(text)[:80]
    back = {r.doc_id: r.text for r in decode_tokens(encode_texts(table, FILE), FILE).collect()}
    assert back == {i: text or "" for i, text in rows}
    first = next(r for r in token_digests(table, FILE).collect() if r.doc_id == 3)
    ids = library.encode(TEXTS[3], add_special_tokens=False).ids
    assert (first.n_tokens, first.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
    assert first.decoded_sha256 == hashlib.sha256(TEXTS[3].encode()).hexdigest()


def test_every_character_is_split_like_the_library(coder):
    library = Tokenizer.from_file(FILE)
    characters = [chr(c) for c in (*range(0x3100), *range(0x3100, 0xD800, 31), *range(0xE000, sys.maxunicode + 1, 31))]
    for i in range(0, len(characters), 4096):
        text = "".join(f"a{c}1{c} {c}" for c in characters[i: i + 4096])
        ids = [t for chunk in coder.encode(text) for t in chunk]
        if ids != library.encode(text, add_special_tokens=False).ids:
            bad = [hex(ord(c)) for c in characters[i: i + 4096] if [t for k in coder.encode(f"a{c}1{c} {c}") for t in k]
                   != library.encode(f"a{c}1{c} {c}", add_special_tokens=False).ids]
            raise AssertionError(bad[:50])


def test_streaming_emits_before_the_end(coder):
    data = b"xy" * 20000
    seen = 0

    def blocks():
        nonlocal seen
        for i in range(0, len(data), 100):
            seen = i
            yield data[i: i + 100]

    stream = coder.encode_piece(blocks())
    next(stream)
    assert seen < coder.lookahead + 1000
    assert b"".join(coder.bytes_of[t] for t in stream) in data


def test_incomplete_characters_decode_to_replacement(coder):
    ids = [t for chunk in coder.encode("日") for t in chunk]
    assert "".join(coder.decode([[i] for i in ids])) == "日"
    half = [i for i in range(256) if coder.bytes_of[i] == "日".encode()[:1]]
    assert "".join(coder.decode([half, half])) == "��"
