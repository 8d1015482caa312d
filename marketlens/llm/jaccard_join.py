"""Near-duplicate documents by an exact Jaccard join on word shingles.

A document is the set of its distinct five-word shingles (its whole word
sequence if shorter), words being runs of visible characters with A-Z in lower
case. Two documents link when their sets share at least 80 of 100 shingles of
their union. Documents with equal sets form a class and are compared once.

The join indexes only a prefix of each set: shingles are put in one global
order, frequent ones last, and two linked sets must share one of their first
fifth. Pairs that meet there pass the length and positional filter while being
joined and a suffix filter on small bitmaps of both sets; the rest are verified
on the full sets, once per pair. Any global order gives the same links: the
frequencies only keep common passages out of the prefixes. They come from a
count sketch of fixed size over all documents, where shingles that share a slot
count as frequent as all of them together.

Prefixes are indexed once per class and one slice of the shingles after another,
and full sets are made only for the pairs to be verified, so that few of either
lie on disk at a time.

Documents without words or text have no shingles and link with nothing. Rows
with one id count as separate documents; a null id can link but never names a
group, except one that has no other id. An empty table gives an empty result.
Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import link_by_keys
from marketlens.llm.node_filter import broadcast_nodes, may_contain_each
from marketlens.llm.workspace import Workspace, free_shuffles

SHINGLE_WORDS = 5
#: Links need this percentage of the union.
SIMILAR = 80

#: Slots of the sketch that counts in how many documents a shingle occurs.
SKETCH_BITS = 22
_SKETCH_PARTS = 64

#: The prefixes are indexed in so many slices.
SLICES = 2

#: How many pivots a large group is compared with in each round.
PIVOT_ROUNDS = (1, 2, 8)

#: Each set also has a bitmap of this many bits, where a shingle flips one bit.
#: Bitmaps differ in at most as many bits as their sets differ in shingles.
BITMAP = 1024
#: The bitmap is also folded into this many 64-bit numbers, compared while joining.
FOLDED = 4
#: Bits of a second bitmap, made only for sets that are to be verified.
WIDE_BITMAP = 16_384

_HELD_SHINGLES = 1 << 18
#: Texts or pairs that a task works on at once.
_ROWS = 1000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; sorts ``values`` in place."""
    values.sort()
    return values[np.insert(values[1:] != values[:-1], 0, True)]


def shingles(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles."""
    words = text.encode("utf-8").lower().split() if text else []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    mixed = hashes[:count] + np.uint64(width)
    for i in range(1, width):
        mixed *= _MIX
        mixed += hashes[i : i + count]
    return _distinct(mixed)


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds the sets of few texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def _text_hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each whole text; null counts as empty."""
    return np.fromiter((xxhash.xxh3_64_intdigest(text.as_buffer() or b"") for text in texts), np.uint64, len(texts)).view(np.int64)


def bitmap(found: np.ndarray, size: int) -> bytes:
    """``size`` bits, of which each shingle flips one."""
    flips = np.bincount((found >> np.uint64(40)) % size, minlength=size)
    return np.packbits(flips.astype(np.uint8) & 1).tobytes()


def _slots(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _frequencies(docs: DataFrame, text_col: str) -> np.ndarray:
    """For each slot of the sketch, how many times documents hold one of its shingles.

    Each task sends its counts one byte of the numbers at a time, so that small
    counts take one byte; parts of the sketch are added up in separate tasks.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sets, held = np.zeros(1 << SKETCH_BITS, dtype=np.uint32), [], 0
        for batch in batches:
            for text in batch.column(0):
                sets.append(_slots(shingles(text.as_py())))
                held += len(sets[-1])
                if held > _HELD_SHINGLES:
                    np.add.at(counts, np.concatenate(sets), 1)
                    sets, held = [], 0
        if sets:
            np.add.at(counts, np.concatenate(sets), 1)
        for part, of_part in enumerate(counts.reshape(_SKETCH_PARTS, -1)):
            places = of_part.view(np.uint8).reshape(-1, 4).T
            rows = [(part, place, values.tobytes()) for place, values in enumerate(places) if values.any()]
            if rows:
                yield _columns(rows)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, place, values in zip(*[column.to_pylist() for column in batch.columns]):
                more = np.frombuffer(values, np.uint8).astype(np.int64) << (8 * place)
                sums[part] = sums[part] + more if part in sums else more
        if sums:
            yield _columns([(part, 0, np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()) for part, total in sums.items()])

    def _columns(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        parts, places, values = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(places, pa.int32()), pa.array(values, pa.binary())], ["part", "place", "counts"])

    schema = "part int, place int, counts binary"
    sums = docs.select(text_col).mapInArrow(counted, schema).repartition("part").mapInArrow(added, schema)
    sketch = np.zeros((_SKETCH_PARTS, (1 << SKETCH_BITS) // _SKETCH_PARTS), dtype=np.int32)
    for row in sums.toLocalIterator():
        sketch[row["part"]] = np.frombuffer(row["counts"], np.int32)
    return sketch.reshape(-1)


def _signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: a hash of its text, set digest ``node``, size ``n``, bitmaps, and the indexed prefix."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, text_col))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in _few_rows(batches):
            nodes, sizes, bitmaps, prefixes = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py())
                sizes.append(len(found))
                nodes.append(xxhash.xxh3_64_intdigest(found.tobytes()) if len(found) else None)
                bitmaps.append(bitmap(found, BITMAP))
                found = found[np.argsort(frequency[_slots(found)], kind="stable")]
                prefixes.append(found[: len(found) - (SIMILAR * len(found) + 99) // 100 + 1])
            offsets = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
            values = np.concatenate([*prefixes, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(_text_hashes(batch.column(1))),
                    pa.array([None if node is None else node - (1 << 63) for node in nodes], pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(bitmaps, pa.binary()),
                    pa.array([np.bitwise_xor.reduce(np.frombuffer(bits, np.int64).reshape(-1, FOLDED)) for bits in bitmaps], pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(offsets, values),
                ],
                ["id", "text", "node", "n", "bits", "folded", "prefix"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    return rows.mapInArrow(signed, "id long, text long, node long, n long, bits binary, folded array<long>, prefix array<long>")


def _full_sets(docs: DataFrame, text_col: str, wanted: DataFrame) -> DataFrame:
    """``(node, shingles)`` of the documents whose text hash is a ``node`` of ``wanted``, and few others.

    Documents are picked while they are read, so only their sets are made and shuffled.
    """
    shared = broadcast_nodes(wanted)

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in _few_rows(batches):
            nodes, sets = [], []
            hashes = _text_hashes(batch.column(0))
            for at in np.flatnonzero(may_contain_each(shared.value, hashes)).tolist():
                if (text := int(hashes[at])) in done:
                    continue
                done.add(text)
                if len(found := shingles(batch.column(0)[at].as_py())):
                    nodes.append(xxhash.xxh3_64_intdigest(found.tobytes()) - (1 << 63))
                    sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])

    return docs.select(text_col).mapInArrow(picked, "node long, shingles binary").dropDuplicates(["node"])


def _differing_bits(one: Column, other: Column) -> Column:
    @F.pandas_udf("long")
    def counted(ones, others):
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(ones), _ROWS):
            some = slice(start, start + _ROWS)
            x, y = (np.frombuffer(b"".join(side.iloc[some]), np.uint64).reshape(len(side.iloc[some]), -1) for side in (ones, others))
            counts.append(np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64))
        return pd.Series(np.concatenate(counts))

    return counted(one, other)


def _wide_bits(sets: Column) -> Column:
    @F.pandas_udf("binary")
    def widened(packed):
        return packed.map(lambda one: bitmap(np.frombuffer(one, np.uint64), WIDE_BITMAP))

    return widened(sets)


def _shared_shingles(one: Column, other: Column) -> Column:
    @F.pandas_udf("long")
    def counted(ones, others):
        def count(x: bytes, y: bytes) -> int:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            return int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())

        return ones.combine(others, count)

    return counted(one, other)


def _postings(classes: DataFrame, work: Workspace) -> DataFrame:
    """``(key, node, info)`` for each shingle that the prefixes of several classes hold."""
    place = F.struct(F.shiftright("place", 32).alias("n"), F.col("place").bitwiseAND(0xFFFFFFFF).alias("at"), "folded")

    def found(part: int) -> DataFrame:
        # Sizes and positions travel as one number, since most rows here are only counted and dropped.
        indexed = classes.select("node", "n", F.posexplode("prefix").alias("at", "key")).where(F.pmod("key", F.lit(SLICES)) == part)
        indexed = indexed.select("key", "node", F.shiftleft("n", 32).bitwiseOR(F.col("at")).alias("place"))
        repeated = indexed.groupBy("key").count().where("count > 1").select("key")
        return indexed.join(repeated, "key").join(classes.select("node", "folded"), "node").select("key", "node", place.alias("info"))

    slices = []
    for part in range(SLICES):
        slices.append(work.keep(found(part)))
        free_shuffles()
    postings = work.keep(reduce(DataFrame.unionByName, slices))
    for one in slices:
        work.drop(one)
    return postings


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id among the documents that links reach.
    """
    work = Workspace(docs.sparkSession, "jaccard")
    signed = work.keep(_signatures(docs, id_col, text_col))

    rows = work.keep(signed.select("id", "node", "n"))
    classes = work.keep(signed.drop("id").where("node is not null").dropDuplicates(["node"]))
    work.drop(signed)
    free_shuffles()
    postings = _postings(classes, work)
    sketches = work.keep(classes.select("node", "n", "bits", "text"))
    work.drop(classes)
    texts, sketches = sketches.select("node", "text"), sketches.drop("text")

    def may_link(x: Column, y: Column) -> Column:
        # The first shingle that two sets share bounds how many they can share.
        left = F.least(x["n"] - x["at"], y["n"] - y["at"])
        total = x["n"] + y["n"]
        differ = reduce(Column.__add__, [F.bit_count(x["folded"][i].bitwiseXOR(y["folded"][i])) for i in range(FOLDED)])
        return ((100 + SIMILAR) * left >= SIMILAR * total) & ((100 + SIMILAR) * differ <= (100 - SIMILAR) * total)

    def of(table: DataFrame, end: str) -> DataFrame:
        return table.select(*[F.col(c).alias(end if c == "node" else f"{c}_{end}") for c in table.columns])

    def close(pairs: DataFrame) -> DataFrame:
        """Pairs whose bitmaps leave enough shingles to share: the suffix filter."""
        differ = pairs.select("a", "b", "total", _differing_bits(F.col("bits_a"), F.col("bits_b")).alias("differ"))
        return differ.where((100 + SIMILAR) * F.col("differ") <= (100 - SIMILAR) * F.col("total")).select("a", "b", "total")

    spent: list[DataFrame] = []

    def kept(table: DataFrame) -> DataFrame:
        """A table for one round; the links found with it are stored before the next one begins."""
        spent.append(work.keep(table))
        return spent[-1]

    def verify(pairs: DataFrame) -> DataFrame:
        while spent:
            work.drop(spent.pop())
        both = pairs.join(of(sketches, "a"), "a").join(of(sketches, "b"), "b")
        near = kept(close(both.withColumn("total", F.col("n_a") + F.col("n_b"))))
        if near.isEmpty():
            return near.select("a", "b")
        ends = near.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sets = kept(_full_sets(docs, text_col, texts.join(ends, "node", "left_semi").select(F.col("text").alias("node"))))
        wide = kept(sets.select("node", _wide_bits(F.col("shingles")).alias("bits")))
        closer = kept(close(near.join(of(wide, "a"), "a").join(of(wide, "b"), "b")))
        full = closer.join(of(sets, "a"), "a").join(of(sets, "b"), "b")
        overlap = full.select("a", "b", "total", _shared_shingles(F.col("shingles_a"), F.col("shingles_b")).alias("overlap"))
        return overlap.where((100 + SIMILAR) * F.col("overlap") >= SIMILAR * F.col("total")).select("a", "b")

    groups = link_by_keys(postings, may_link, verify, work, PIVOT_ROUNDS)
    classes = rows.where("node is not null").groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    grouped = classes.join(groups, "node", "left").where("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = work.keep(grouped.join(firsts, "component").select("node", "component_id"))
    return rows.join(members, "node", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of similar documents, that of the smallest id.

    Rows are told apart by number, so null and repeated ids are safe; a null id comes last.
    """
    rows = Workspace(docs.sparkSession, "near-copies").keep_whole_rows(docs)
    doc_id, texts = F.col(f"doc.`{id_col}`"), rows.select("row_number", F.col(f"doc.`{text_col}`").alias("text"))
    groups = similar_documents(texts, "row_number", "text").select(F.col("id").alias("row_number"), "component_id")
    place = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), "row_number").alias("place")
    members = rows.select("row_number", place).join(groups, "row_number")
    kept = members.groupBy("component_id").agg(F.min("place").alias("first")).select("first.row_number")
    return rows.join(kept, "row_number", "left_semi").select("doc.*")
