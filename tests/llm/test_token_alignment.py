"""Aligned tokens against a plain definition on the libraries' own tokens."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from marketlens.llm.token_alignment import Groups, align

DIR = os.environ["TOKENIZER_DIR"]
PATHS = [f"{DIR}/byte_bpe_50k.json", f"{DIR}/piece_bpe_32k.model"]


def _expected(texts):
    whole = Tokenizer.from_file(PATHS[0])
    whole.encode_special_tokens = True
    letters = {c: b for b, c in enumerate(_byte_letters())}
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    links, digests, sizes = {}, {}, {}
    for i, text in texts:
        links[i], digests[i], sizes[i] = [], "", (0, 0, 0)
        a = whole.encode(" " + (text or ""), add_special_tokens=False)
        b = pieces.encode(text or "")
        bytes_a = [bytes(letters[c] for c in t) for t in a.tokens]
        names = map(pieces.id_to_piece, b)
        bytes_b = [bytes([int(n[3:-1], 16)]) if pieces.is_byte(t) else n.replace("▁", " ").encode() for t, n in zip(b, names)]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            continue
        ends = [list(accumulate(map(len, side))) for side in (bytes_a, bytes_b)]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [([], []) for _ in common]
        for side, (ids, stops) in enumerate(zip((a.ids, b), ends)):
            at = 0
            for token, stop in zip(ids, stops):
                while stop > common[at]:
                    at += 1
                groups[at][side].append(token)
        links[i] = [pair for group in groups for pair in product(*group)]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        digests[i], sizes[i] = hashlib.sha256(written.encode()).hexdigest(), (len(a.ids), len(b), len(groups))
    count = Counter(pair for found in links.values() for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return {
        (i, *sizes[i], len(found), sum(count[p] == most[p[0]] for p in found), sum(count[p] for p in found), digests[i])
        for i, found in links.items()
    }


def _byte_letters():
    """The character that stands for each byte, taken from the library."""
    from tokenizers.pre_tokenizers import ByteLevel

    decode = decoders.ByteLevel()
    letters = {ord(decode.decode([c])): c for c in ByteLevel.alphabet() if decode.decode([c]).isascii()}
    rest = sorted(set(ByteLevel.alphabet()) - set(letters.values()))
    # Bytes from 128 on: printable ones stand for themselves, the others follow in order.
    own = {ord(c): c for c in rest if ord(c) < 256}
    others = iter(c for c in rest if ord(c) >= 256)
    return [letters.get(b) or own.get(b) or next(others) for b in range(256)]


def _texts():
    pick = random.Random(4)
    words = ["Hello", "world", "<|endoftext|>", "naïve", "字字", "😀", "1234", "don't", "\n", "\t", "ﬁ", "unbelievably", "x" * 9, "</s>"]
    made = ["".join(pick.choice(words) + pick.choice([" ", "", "  "]) for _ in range(pick.randint(1, 200))) for _ in range(60)]
    return list(enumerate([None, "", " ", "a", "̀", " ".join(["word"] * 400), "a" * 3000, "ab" * 999, " " * 12000 + "x", *made, *made[:5]]))


@pytest.mark.parametrize("chunk", [1 << 20, 50])
def test_alignment_equals_plain_definition(spark, chunk):
    docs = spark.createDataFrame([(i, text, "x") for i, text in _texts()], "doc_id long, text string, id string").repartition(3)
    got = [tuple(row) for row in align(docs, *PATHS, chunk=chunk).collect()]
    assert len(got) == len(_texts()) and set(got) == _expected(_texts())


def test_no_texts(spark):
    assert align(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0


def test_groups_are_written_without_an_object_per_token():
    ids, group = np.arange(20_000, dtype=np.int32), np.arange(20_000)
    groups = Groups(ids, ids, group, group, len(ids))
    assert groups.text() == ";".join(f"{i}|{i}" for i in range(20_000)).encode()
    tracemalloc.start()
    try:
        groups.text()
        assert tracemalloc.get_traced_memory()[1] < 60 * 2 * len(ids)
    finally:
        tracemalloc.stop()
