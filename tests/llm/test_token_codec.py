"""Byte-level BPE against the tokenizers library, on odd strings and long texts made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelake.llm import byte_bpe
from carelake.llm.byte_bpe import ByteBpe, TextCodec

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [
    "a", "b", "e", "the", "ing", "'", "'s", "'l", "l", "'ll", "r", "'re", " ", "  ", "\n", " \n", "\x1c", "\x85", "\xa0", "　", "1", "23",
    "é", "é", "日本", "👍🏽", "!", "...", "_", "½", "﻿", "<|endoftext|>", "<|endof", "text|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


@pytest.fixture(scope="module")
def bpe():
    with open(TOKENIZER, encoding="utf-8") as source:
        return ByteBpe(source.read())


def joined(bpe, text, part_chars):
    """Tokens of ``text`` by way of parts of a few characters."""
    runs = []
    for part in bpe.parts(text, part_chars):
        if part["part"] in bpe.special:
            runs.append([byte_bpe.Encoded("", None, bpe.encode_any(part["part"]), None)])
        elif part["open"]:
            runs[-1].append(bpe.encode_part(part["part"]))
        else:
            runs.append([bpe.encode_part(part["part"])])
    return [token for run in runs for token in bpe.join_all(run).tokens.tolist()]


def test_tokens_equal_the_library_whole_and_joined_from_parts(library, bpe):
    with open(TOKENIZER, encoding="utf-8") as source:
        bytes_of = byte_bpe.token_bytes(source.read())
    pick = random.Random(3)
    for _ in range(3_000):
        text = "".join(pick.choices(PARTS, k=pick.randint(0, 40)))
        want = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode_any(text).tolist() == want
        assert joined(bpe, text, 3) == want
        assert byte_bpe.decode_tokens(np.array(want, np.int32), bytes_of) == library.decode(want, skip_special_tokens=False)


def test_halves_of_an_unsplit_piece_join_to_its_tokens(library, bpe, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PIECE_BYTES", 16)
    pick = random.Random(4)
    for letters in ("ab", "aA", "a", "abcdefghijklmnopqrstuvwxyz", "=-", "01", "日本語", "etaoin", "._") * 60:
        text = "".join(pick.choices(letters, k=pick.randint(1, 600)))
        assert bpe.encode_any(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_texts_are_encoded_in_parts_and_decoded(spark, library):
    pick = random.Random(5)
    texts = [
        "a" * 5_000, "word " * 3_000, "ab12" * 3_000 + "x" * 9_000, " ".join(["日本語" * 40] * 100), "<|endoftext|>" * 700, "\n" * 9_000,
        "x <|endoftext|>" + "'" * 4_000 + "s" * 4_000, "", None, "short", *("".join(pick.choices(PARTS, k=6_000)) for _ in range(10)),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "b", "x"), (0, "c", "x")], "doc_id long, text string, tokens string")
    codec = TextCodec(spark, TOKENIZER)
    encoded = codec.encode(docs, part_chars=500)
    rows = encoded.select("doc_id", "tokens", codec.decode(encoded.tokens).alias("text")).collect()
    got = sorted(((r.doc_id, r.tokens, r.text) for r in rows), key=repr)
    want = [(i, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in [*enumerate(texts), (None, "b"), (0, "c")]]
    assert got == sorted(want, key=repr)
    assert sorted(((r.doc_id, r.tokens, r.decoded) for r in codec.encode(docs, part_chars=500, with_decoded=True).collect()), key=repr) == got
    assert codec.encode(docs.limit(0)).count() == 0
