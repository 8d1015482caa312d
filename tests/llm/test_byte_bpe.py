"""Encoding against the tiktoken library, and exact round trips."""

import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe as B

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PARTS = ["a", "th", "er", "the", "ing", " ", "  ", "\n", "é", "日本", "😀", "'s", "'", "12", "AA", "==", "\x00", "\x85", "\x1c", "\t"]


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("own", pat_str=B.SPLIT_PATTERN, mergeable_ranks=B.read_ranks(RANKS), special_tokens={})


def _packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("limits", [{}, {"_BLOCK_CHARS": 40, "_BLOCK_BYTES": 16}])
def test_ids_equal_the_library(reference, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(B, name, value)
    encoder = B.Encoder(B.read_ranks(RANKS), max_pieces=500)
    encoder.transducer.max_states = 2000
    pick = random.Random(5)
    for size in [0, 1, 3, 10, 60] * 400:
        text = "".join(pick.choice(PARTS) for _ in range(size))
        assert encoder.encode(text) == _packed(reference.encode_ordinary(text)), repr(text)
    for text in ["aeiou" * 3000, "   \n  x", "a" * 5000]:
        assert encoder.encode(text) == _packed(reference.encode_ordinary(text))


def test_decoding_carries_split_characters():
    encoder, tokens = B.Encoder(B.read_ranks(RANKS)), B._token_bytes(RANKS)
    packed = encoder.encode("naïve 😀 日本語")
    ids = struct.unpack(f"<{len(packed) // 4}I", packed)
    assert "".join(B.decode_stream(tokens, [ids[i : i + 1] for i in range(len(ids))])) == "naïve 😀 日本語"


def test_columns_round_trip(spark):
    rows = [(1, "Hello, wörld"), (2, None), (3, ""), (3, ""), (4, "x " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = docs.select("doc_id", "text", B.encode(F.col("text"), RANKS).alias("ids"))
    back = ids.select("doc_id", "text", "ids", B.decode(F.col("ids"), RANKS).alias("back")).collect()
    assert len(back) == 5
    assert all(row["back"] == (row["text"] or "") for row in back)
    assert all(len(row["ids"]) == 0 for row in back if not row["text"])
    assert docs.limit(0).select(B.encode(F.col("text"), RANKS)).count() == 0


@pytest.mark.parametrize("text", ["x  ", "x\n ", "  ", " ", "x ", "  x", "x  y "])
def test_spaces_at_the_end_are_one_piece(text):
    # Ranks made up for the test, with two spaces and a line break with a space as tokens.
    ranks = {bytes([i]): i for i in range(256)} | {b"  ": 256, b"\n ": 257}
    library = tiktoken.Encoding("made-up", pat_str=B.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert B.Encoder(ranks).encode(text) == _packed(library.encode_ordinary(text))
