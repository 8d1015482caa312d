"""Byte-level BPE encoding and decoding of whole texts.

The merge ranks compile into a finite-state transducer from bytes to tokens.
It reads a piece from left to right and keeps every way the piece may still be
cut: the tokens chosen so far and the vocabulary entry being spelled. Two
tokens may stand side by side only if no merge would have joined bytes across
their border, which leaves exactly one way per prefix, so following all ways at
once gives a deterministic machine. Its states are made on first use and a
token is emitted once all remaining ways agree on it, at most one longest
token later. Decoding joins token bytes and feeds them to an incremental UTF-8
decoder, which carries characters split between tokens.

A null text counts as empty and gives no tokens. Every text is read whole, in
blocks cut where the split pattern always ends a piece, so memory is bounded
by the text itself. Rows are independent: repeated rows give repeated results,
an empty table an empty one.
"""

from __future__ import annotations

import base64
import codecs
import functools
import gc
import re
import struct
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are cut into pieces that are encoded on their own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Transducer states and encoded pieces remembered per Python worker.
MAX_STATES = 200_000
MAX_PIECES = 400_000

_BLOCK_CHARS = 1 << 20
_BLOCK_BYTES = 1 << 16
_COLUMNS = 64
_NEW_ROW = array("i", bytes(4 * _COLUMNS))
_BLOCK_TOKENS = 1 << 14
_ROOT = 0
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)").search
_PIECE_BORDER = re.compile(r"(?<=\S) ").search


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their merge rank (also their id) from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """The byte-to-token machine of one vocabulary, determinised as it is used.

    A state is the set of open ways: for each place where the token being
    spelled may have begun, the token before it and the trie node reached.
    The state also tells the last token of the text read so far.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.max_states = max_states
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._children: list[dict[int, int]] = [{}]
        self._token_at = [-1]
        self._depth = [0]
        for token, rank in ranks.items():
            node = _ROOT
            for depth, byte in enumerate(token, 1):
                follower = self._children[node].get(byte)
                if follower is None:
                    follower = self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._token_at.append(-1)
                    self._depth.append(depth)
                node = follower
            self._token_at[node] = rank
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._edges: tuple[dict[int, list[int]], ...] = ({}, {})
        self._borders: dict[tuple[int, int], bool] = {}
        self._reset()

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if len(self._states) > self.max_states:
            self._reset()
        table, column = self._table, self._column
        out: list[int] = []
        path = [0]  # the state after each byte, from the border emitted so far
        at = 0
        for start in range(0, len(piece), _BLOCK_BYTES):
            if start:
                border = self._settled(path)
                out += self._before(path, border)
                path = path[border:]
            for byte in piece[start : start + _BLOCK_BYTES]:
                at = table[at * _COLUMNS + column[byte]] or self._step(at, byte)
                path.append(at)
        found = self._before(path, len(path) - 1)
        return out + found if out else found

    def _before(self, path: list[int], end: int) -> list[int]:
        """The tokens that lead to position ``end``."""
        found = []
        while end > 0:
            token = self._last[path[end]]
            found.append(token)
            end -= self._lengths[token]
        found.reverse()
        return found

    def _settled(self, path: list[int]) -> int:
        """The latest border that every open way passes: tokens before it are final."""
        starts = {len(path) - 1 - self._depth[node] for _, node in self._states[path[-1]]}
        while len(starts) > 1:
            furthest = max(starts)
            starts.remove(furthest)
            starts.add(furthest - self._lengths[self._last[path[furthest]]])
        return starts.pop()

    def _reset(self) -> None:
        start = ((-1, _ROOT),)
        self._states = [start]
        self._numbers = {start: 0}
        self._last = [-1]  # by state: the token that ends the text read
        # Next states: a dense table for the bytes met first, a dictionary for
        # others. The start is never a next state, so 0 stands for unknown.
        self._table = array("i", bytes(4 * _COLUMNS))
        self._column = [0] * 256
        self._columns_used = 1
        self._rare: dict[int, int] = {}

    def _step(self, at: int, byte: int) -> int:
        """Look up, or work out and remember, the state after ``byte``."""
        known = self._rare.get(at << 8 | byte)
        if known:
            return known
        ways, found = [], -1
        for before, node in self._states[at]:
            node = self._children[node].get(byte)
            if node is None:
                continue
            if self._children[node]:
                ways.append((before, node))
            token = self._token_at[node]
            if found < 0 <= token and (before < 0 or self._may_touch(before, token)):
                found = token
        state = (*ways, (found, _ROOT))
        number = self._numbers.setdefault(state, len(self._states))
        if number == len(self._states):
            self._states.append(state)
            self._last.append(found)
            self._table.extend(_NEW_ROW)
        if not self._column[byte] and self._columns_used < _COLUMNS:
            self._column[byte] = self._columns_used
            self._columns_used += 1
        if self._column[byte]:
            self._table[at * _COLUMNS + self._column[byte]] = number
        else:
            self._rare[at << 8 | byte] = number
        return number

    def _split(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made ``token``; None for a single byte."""
        if token not in self._halves:
            parts = [bytes([byte]) for byte in self.tokens[token]]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks) + 1), i) for i in range(len(parts) - 1))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def _edge(self, token: int, side: int) -> list[int]:
        """Tokens that stood at one end of ``token`` while it was merged, first to last."""
        known = self._edges[side].get(token)
        if known is None:
            halves = self._split(token)
            known = self._edges[side][token] = [*self._edge(halves[side], side), token] if halves else [token]
        return known

    def _may_touch(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens alone.

        Merges run in rank order. At each moment one token ends at the border
        and one starts there; they would join if their merge came before the
        next merge that changes either (of equal merges the left one is first).
        """
        known = self._borders.get((left, right))
        if known is None:
            if len(self._borders) > 4 * self.max_states:
                self._borders.clear()
            known = self._borders[left, right] = self._stays_open(self._edge(left, 1), self._edge(right, 0))
        return known

    def _stays_open(self, ends: list[int], starts: list[int]) -> bool:
        never = len(self.ranks) + 1
        i = j = 0
        while True:
            next_left = ends[i + 1] if i + 1 < len(ends) else never
            next_right = starts[j + 1] if j + 1 < len(starts) else never
            joined = self.ranks.get(self.tokens[ends[i]] + self.tokens[starts[j]], never)
            if joined < next_left and joined <= next_right:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1


class Memo(dict):
    """Results of ``make`` by key, bounded: the older half goes when it is full."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit // 2, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes texts; remembers the packed ids of recent pieces and words."""

    def __init__(self, ranks: dict[bytes, int], max_pieces: int = MAX_PIECES):
        self.transducer = Transducer(ranks)
        self._find_pieces = regex.compile(SPLIT_PATTERN).findall
        self._pieces = Memo(self._encode_piece, max_pieces)
        self._words = Memo(self._encode_word, max_pieces)

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if _INNER_SPACE(text):
            return b"".join([self._encode_span(block) for block in _blocks(text)])
        # Each space is then next to a visible character, and a piece begins there.
        first, *words = text.split(" ")
        return self._encode_span(first) + b"".join(map(self._words.__getitem__, words))

    def _encode_word(self, word: str) -> bytes:
        """Ids of a word and the space before it; letters alone are one piece."""
        return self._encode_piece(" " + word) if word.isalpha() else self._encode_span(" " + word)

    def _encode_span(self, span: str) -> bytes:
        return b"".join(
            [self._words[piece[1:]] if piece[0] == " " and piece[1:].isalpha() else self._pieces[piece] for piece in self._find_pieces(span)]
        )

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.transducer.encode(piece.encode("utf-8"))
        return struct.pack(f"<{len(ids)}I", *ids)


def _blocks(text: str) -> Iterator[str]:
    """``text`` in blocks of about a million characters that begin with a piece."""
    start = 0
    while len(text) - start > _BLOCK_CHARS and (border := _PIECE_BORDER(text, start + _BLOCK_CHARS)):
        yield text[start : border.start()]
        start = border.start()
    yield text[start:]


def decode_stream(tokens: list[bytes], ids: Iterable[Iterable[int]]) -> Iterator[str]:
    """Text of a stream of id blocks, as soon as its characters are complete."""
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for block in ids:
        yield decoder.decode(b"".join(map(tokens.__getitem__, block)))
    yield decoder.decode(b"", final=True)


@functools.cache
def _encoder(path: str) -> Encoder:
    return Encoder(read_ranks(path))


@functools.cache
def _token_bytes(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    ``ranks_path`` names the rank file, at the same place on every machine; each
    Python worker reads it once.
    """

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        gc.disable()  # its cycles of the large memo tables would take a third of the time
        try:
            return texts.map(_encoder(ranks_path).encode)
        finally:
            gc.enable()

    return encoded(F.coalesce(text, F.lit("")))


def decode(token_ids: Column, ranks_path: str) -> Column:
    """Text of packed token ids; bytes that are no UTF-8 become U+FFFD."""

    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        tokens = _token_bytes(ranks_path)
        return packed.map(lambda ids: "".join(decode_stream(tokens, _blocks_of(ids))))

    return decoded(token_ids)


def _blocks_of(packed: bytes) -> Iterator[tuple[int, ...]]:
    for start in range(0, len(packed), 4 * _BLOCK_TOKENS):
        block = packed[start : start + 4 * _BLOCK_TOKENS]
        yield struct.unpack(f"<{len(block) // 4}I", block)
