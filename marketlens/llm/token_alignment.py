"""Which tokens of two tokenizers stand for the same bytes.

A text is encoded by a byte-level BPE (A) and by a piece model (B). Byte offsets
at which tokens of both end cut the text into groups; every A token of a group is
linked with every B token of it.

A text of more than ``CHUNK`` bytes is cut into byte ranges that go to different
tasks. What a range says about its text is a fragment: the open tokens before its
first common boundary, the groups it closes, and the open tokens after its last
boundary. Joining two neighbouring fragments closes the group between them. This
is associative, so fragments are joined in a tree, some neighbours at a time.

Texts that are null or empty have no tokens; nor have those that a tokenizer
changes, because its tokens then stand for other bytes. Rows that share an id
count as separate texts. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cache, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marketlens.llm.byte_bpe import SPLIT_PATTERN
from marketlens.llm.digests import ordered_digests
from marketlens.llm.workspace import Workspace

#: Longer texts are aligned by several tasks, one for each range of so many bytes.
CHUNK = 1 << 20
#: Neighbouring fragments joined at once, and texts whose pairs are looked up together.
_FAN = 32
_PACK_BITS = 8

#: Groups with more links than this are counted by distinct tokens.
_WIDE = 4096
#: Runs of white space from this length go to the slower library, as the fast one's patterns fail on them.
_LONG_GAP = re.compile(r"\s{10000}")

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_CLOSED = "row long, long boolean, place long, n_a long, n_b long, n_groups long, n_links long, pairs array<long>, times array<long>, sha256 string, groups binary"
_RANGE = "row long, part long, a array<int>, a_ends array<long>, b array<int>, b_ends array<long>"
_OPEN = "closes boolean, head_a array<int>, head_b array<int>, tail_a array<int>, tail_b array<int>, tail_part long, joints array<struct<part:long,a:array<int>,b:array<int>>>"


class ByteTokens:
    """A byte-level BPE from a tokenizer file, with the bytes of its tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
        merged = {"".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]}
        words = [w for w in model["vocab"] if len(w) == 1 or w in merged]
        ranks = {bytes(letters[c] for c in w): model["vocab"][w] for w in words}
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for word, rank in ranks.items():
            self.lengths[rank] = len(word)
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = Tokenizer.from_file(path)
        self._whole.encode_special_tokens = True

    def encode(self, text: str) -> np.ndarray:
        if _LONG_GAP.search(text):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype=np.int32)
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)


class PieceTokens:
    """A piece model with the bytes of its pieces."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:-1], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths = np.array([len(b) for b in self.bytes])

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


byte_tokens, piece_tokens = cache(ByteTokens), cache(PieceTokens)


def tokens(text: str | None, a_path: str, b_path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Ids and end offsets of both tokenizers over a space and ``text``; None if it has no tokens."""
    if not text:
        return None
    model_a, model_b = byte_tokens(a_path), piece_tokens(b_path)
    found = model_b.encode(text)
    if b"".join(map(model_b.bytes.__getitem__, found)) != b" " + text.encode("utf-8"):
        return None
    a, b = model_a.encode(" " + text), np.array(found, dtype=np.int32)
    return a, np.cumsum(model_a.lengths[a]), b, np.cumsum(model_b.lengths[b])


class Groups(NamedTuple):
    """Tokens of both sides with the number of their group, ``count`` groups in all."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    count: int

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked id pairs (A id in the upper 32 bits) and how often each is linked."""
        per_a, per_b = np.bincount(self.group_a, minlength=self.count), np.bincount(self.group_b, minlength=self.count)
        first_b = np.cumsum(per_b) - per_b
        wide = per_a * per_b > _WIDE
        narrow = ~wide[self.group_a]
        repeat = per_b[self.group_a[narrow]]
        within = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
        other = self.b[np.repeat(first_b[self.group_a[narrow]], repeat) + within]
        pairs, times = np.unique(np.repeat(self.a[narrow].astype(np.int64) << 32, repeat) | other, return_counts=True)
        if not wide.any():
            return pairs, times
        found = [(pairs, times)]
        for group in np.flatnonzero(wide):
            a, n_a = np.unique(self.a[self.group_a == group], return_counts=True)
            b, n_b = np.unique(self.b[self.group_b == group], return_counts=True)
            found.append((((a.astype(np.int64) << 32)[:, None] | b).ravel(), np.outer(n_a, n_b).ravel()))
        pairs, times = map(np.concatenate, zip(*found))
        order = np.argsort(pairs, kind="stable")
        starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        return pairs[order][starts], np.add.reduceat(times[order], starts)

    def text(self) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        if not self.count:
            return b""
        # Every token takes its place in the merged order; the last A and the last B token of a group end differently.
        place_a = np.arange(len(self.a)) + np.searchsorted(self.group_b, self.group_a)
        place_b = np.arange(len(self.b)) + np.searchsorted(self.group_a, self.group_b, side="right")
        merged = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        merged[place_a] = self.a * 3 + np.diff(self.group_a, append=self.count).astype(bool)
        merged[place_b] = self.b * 3 + 2 * np.diff(self.group_b, append=self.count).astype(bool)
        characters = _written(int(merged.max()).bit_length())[merged].view(np.uint8)
        return characters[characters != 0].tobytes()[:-1]

    def row(self, row: int, long: bool, place: int) -> tuple:
        """What is kept of the groups; those of a long text also as text, for its digest."""
        pairs, times = self.links()
        text = self.text()
        digest = "" if long or not self.count else hashlib.sha256(text).hexdigest()
        return (row, long, place, len(self.a), len(self.b), self.count, int(times.sum()), pairs, times, digest, text if long else None)


@cache
def _written(bits: int) -> np.ndarray:
    """For each code below ``1 << bits``, an id and what follows it, filled up with zero bytes.

    A code is three times the id, plus 0 for ``,`` inside a side, 1 for ``|``
    between the sides or 2 for ``;`` after the group.
    """
    return np.array([b"%d%c" % (code // 3, b",|;"[code % 3]) for code in range(1 << bits)])


def cut(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[Groups, int]:
    """The groups up to the last common boundary, and that boundary; -1 if there is none."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(common):
        return Groups(a[:0], b[:0], a[:0], b[:0], 0), -1
    n_a, n_b = (np.searchsorted(ends, common[-1], side="right") for ends in (a_ends, b_ends))
    return Groups(a[:n_a], b[:n_b], np.searchsorted(common, a_ends[:n_a]), np.searchsorted(common, b_ends[:n_b]), len(common)), int(common[-1])


class Fragment(NamedTuple):
    """The open ends of neighbouring byte ranges, and the groups closed between them."""

    closes: bool
    head_a: list[int]
    head_b: list[int]
    tail_a: list[int]
    tail_b: list[int]
    tail_part: int
    joints: list[dict]

    def __add__(self, right: Fragment) -> Fragment:
        """This fragment followed by ``right``; the order of additions does not matter."""
        if not self.closes:
            return right._replace(head_a=self.head_a + right.head_a, head_b=self.head_b + right.head_b)
        a, b = self.tail_a + right.head_a, self.tail_b + right.head_b
        if not right.closes:
            return self._replace(tail_a=a, tail_b=b)
        joint = {"part": self.tail_part, "a": a, "b": b}
        return right._replace(head_a=self.head_a, head_b=self.head_b, joints=[*self.joints, joint, *right.joints])


def fragment(part: int, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> tuple[Groups, Fragment]:
    """The groups that lie inside a byte range, and its open ends."""
    groups, last = cut(a, a_ends, b, b_ends)
    if last < 0:
        return groups, Fragment(False, a.tolist(), b.tolist(), [], [], part, [])
    n_a, n_b = (int(np.searchsorted(numbers, 1)) for numbers in (groups.group_a, groups.group_b))
    open_ends = Fragment(
        True, a[:n_a].tolist(), b[:n_b].tolist(), a[len(groups.a) :].tolist(), b[len(groups.b) :].tolist(), part, []
    )
    return Groups(groups.a[n_a:], groups.b[n_b:], groups.group_a[n_a:] - 1, groups.group_b[n_b:] - 1, groups.count - 1), open_ends


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def align(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """One row per text: how its tokens group, and how usual its links are.

    ``id``; ``n_a``, ``n_b`` tokens; ``n_groups``; ``n_links``; ``n_best``, the
    links whose pair is found in as many texts as any of its A id; ``count_sum``,
    the texts that hold the pair, summed over the links; ``groups_sha256``, the
    digest of all groups in order, empty without tokens.
    """
    work = Workspace(docs.sparkSession, "token-alignment")
    is_long = F.coalesce(F.octet_length(F.col(text_col)) > chunk, F.lit(False))
    row = F.monotonically_increasing_id() * 2 + is_long.cast("int")
    texts = docs.select(row.alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), is_long.alias("long"))
    id_ddl = f"id {texts.schema['id'].dataType.simpleString()}"
    whole_ddl, range_ddl = f"{_CLOSED}, {id_ddl}", f"{_RANGE}, {id_ddl}"
    whole_schema, range_schema, piece_schema = _schema(whole_ddl), _schema(range_ddl), _schema(f"{whole_ddl}, part long, {_OPEN}")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(batch.num_rows):
                row, doc_id, text = (batch.column(c)[at].as_py() for c in range(3))
                yield row, doc_id, tokens(text, a_path, b_path) or (np.empty(0, np.int32),) * 4

    def align_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((*cut(*found)[0].row(row, False, 0), doc_id) for row, doc_id, found in encoded(batches)), whole_schema)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def split() -> Iterator[tuple]:
            for row, doc_id, (a, a_ends, b, b_ends) in encoded(batches):
                parts = 1 + (int(a_ends[-1]) - 1) // chunk if len(a) else 1
                edges = np.arange(parts + 1) * chunk
                at_a, at_b = np.searchsorted(a_ends, edges, side="right"), np.searchsorted(b_ends, edges, side="right")
                for part in range(parts):
                    in_a, in_b = slice(*at_a[part : part + 2]), slice(*at_b[part : part + 2])
                    yield row, part, a[in_a], a_ends[in_a], b[in_b], b_ends[in_b], doc_id

        yield from _batches(split(), range_schema, 1)

    def align_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for at in range(batch.num_rows):
                    row, part, doc_id = (batch.column(c)[at].as_py() for c in (0, 1, 6))
                    groups, open_ends = fragment(part, *(batch.column(c)[at].values.to_numpy() for c in range(2, 6)))
                    yield *groups.row(row, True, 2 * part), doc_id, part, *open_ends

        yield from _batches(pieces(), piece_schema, 1)

    def close_joints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joints() -> Iterator[tuple]:
            for batch in batches:
                for text in batch.to_pylist():
                    # A text begins and ends at a boundary, so what is open before its first one is a group too.
                    first = [{"part": -1, "a": text["head_a"], "b": text["head_b"]}] if text["closes"] else []
                    for joint in first + text["joints"]:
                        a, b = np.array(joint["a"], np.int32), np.array(joint["b"], np.int32)
                        groups = Groups(a, b, np.zeros_like(a), np.zeros_like(b), 1)
                        yield *groups.row(text["row"], True, 2 * joint["part"] + 1), None

        yield from _batches(joints(), whole_schema)

    whole = texts.where("NOT long").select("row", "id", "text").mapInArrow(align_whole, whole_ddl)
    cut_up = texts.where("long").select("row", "id", "text").mapInArrow(ranges, range_ddl).repartition("row", "part")
    pieces = work.keep(cut_up.mapInArrow(align_ranges, f"{whole_ddl}, part long, {_OPEN}"))
    joints = _joined(pieces.select("row", "part", *Fragment._fields)).mapInArrow(close_joints, whole_ddl)
    closed = whole.unionByName(pieces.select(whole.columns)).unionByName(joints)
    closed = work.keep(closed.withColumn("pack", F.shiftright(F.monotonically_increasing_id(), _PACK_BITS)))
    scored = _scored(closed, work, id_ddl)
    sums = [F.sum(c).alias(c) for c in [*COUNTS, "n_best", "count_sum"]]
    result = scored.groupBy("row").agg(F.first("id", ignorenulls=True).alias("id"), *sums, F.max("sha256").alias("short_sha256"))
    long_digests = ordered_digests(closed.where("octet_length(groups) > 0"), "row", "place", "groups", b";")
    result = result.join(long_digests, "row", "left")
    return result.select("id", *COUNTS, "n_best", "count_sum", F.coalesce("sha256", "short_sha256").alias("groups_sha256"))


def _joined(fragments: DataFrame) -> DataFrame:
    """The fragments of each text joined into one, in rounds of ``_FAN`` neighbours."""
    ddl = f"row long, part long, {_OPEN}"
    schema = _schema(ddl)

    def add(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        whole = reduce(Fragment.__add__, [Fragment(*(r[c] for c in Fragment._fields)) for r in rows])
        return pa.Table.from_pylist([{"row": rows[0]["row"], "part": rows[0]["part"] // _FAN, **whole._asdict()}], schema)

    last = fragments.agg(F.max("part")).first()[0] or 0
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / _FAN)).applyInArrow(add, ddl)
        last //= _FAN
    return fragments


def _scored(closed: DataFrame, work: Workspace, id_ddl: str) -> DataFrame:
    """``closed`` with ``n_best`` and ``count_sum`` in place of its pairs.

    Few of a text's pairs are new to the texts around it, so counts are looked
    up once for each pack of rows and not for each text.
    """
    pairs = closed.select("pack", "row", "long", F.explode("pairs").alias("pair"))
    packs = work.keep(pairs.groupBy("pack", "pair").agg(F.count_if(~F.col("long")).alias("texts")))
    of_long = pairs.where("long").select("row", "pair").distinct().groupBy("pair").agg(F.count("*").alias("texts"))
    texts = packs.select("pair", "texts").unionByName(of_long).groupBy("pair").agg(F.sum("texts").alias("texts"))
    texts = texts.withColumn("a", F.shiftright("pair", 32))
    most = texts.groupBy("a").agg(F.max("texts").alias("most"))
    known = packs.select("pack", "pair").join(texts.join(most, "a"), "pair").select("pack", "pair", "texts", (F.col("texts") == F.col("most")).alias("best"))
    ddl = f"row long, {id_ddl}, {', '.join(f'{c} long' for c in COUNTS)}, sha256 string, n_best long, count_sum long"
    schema = _schema(ddl)
    kept = schema.names[:-2]

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        lists = rows["pairs"].combine_chunks()
        times = rows["times"].combine_chunks().flatten().to_numpy()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        at = np.searchsorted(counts["pair"].to_numpy(), lists.flatten().to_numpy())
        sums = [np.zeros(len(lists), dtype=np.int64) for _ in range(2)]
        if len(at):
            np.add.at(sums[0], owner, times * counts["best"].to_numpy()[at])
            np.add.at(sums[1], owner, times * counts["texts"].to_numpy()[at])
        return pa.Table.from_arrays([*(rows[c] for c in kept), *map(pa.array, sums)], schema=schema)

    rows = closed.select("pack", "pairs", "times", *kept)
    return rows.groupBy("pack").cogroup(known.groupBy("pack")).applyInArrow(score, ddl)
