"""Benchmark items that leaked into training documents.

The test items form a BM25 inverted index. Each document is cut into passages,
overlapping by half and at least twice as long as the longest item, and every
passage queries the index for all items that reach a share of the score they
give themselves. Postings lie in blocks with their highest impact, so a
block-max WAND search skips items that cannot reach the threshold; a first pass
over the whole document drops passages whose rare words cannot lift any item
that far. A hit counts only if most word sequences of both the item's question
and its answer stand in the passage. Items under ``MIN_WORDS`` words would match
by chance that way, so all their words must stand there in one piece.

The index is broadcast in blocks of at most ``ITEMS_PER_BLOCK`` items, and every
document is searched against every block, so neither side has to fit anywhere.
Word weights and the length of passages come from all items, so the number of
blocks changes no result.

Words are runs of letters and digits in lower case, and single characters in
scripts written without spaces. Documents and items without text match nothing.
Repeated documents or items each give their own rows; a null id stays
null. Empty tables give an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workspace import Workspace

K1, B = 1.2, 0.75
#: Share of an item's own BM25 score that a passage must reach.
RETRIEVE = 0.7
#: Share of the question's and of the answer's word sequences that must be found.
OVERLAP = 0.7
SEQUENCE_WORDS = 3
MIN_WORDS = 8
ITEMS_PER_BLOCK = 20_000
POSTINGS_PER_BLOCK = 64
MIN_STRIDE = 64

_END = 1 << 62
_ROUNDING = 1e-9

#: Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = "\u0e01-\u0e30\u0e32\u0e33\u0e40-\u0e46\u0e81-\u0eb0\u0ec0-\u0ec6\u1000-\u102a\u1780-\u17b3\u3041-\u3096\u30a1-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_words = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]").findall


def words(text: str | None) -> list[str]:
    return _words(text.lower()) if text else []


def sequences(of: list[str]) -> set[tuple[str, ...]]:
    width = min(SEQUENCE_WORDS, len(of))
    return {tuple(of[i : i + width]) for i in range(len(of) - width + 1)} if width else set()


class ItemStatistics(NamedTuple):
    """What BM25 needs to know about all test items that have words."""

    count: int
    mean_words: float
    longest: int
    #: How many items hold each word.
    holding: dict[str, int]


class ItemIndex:
    """BM25 index of test items, each item's impacts scaled to sum to 1.

    ``of_all`` describes all items where these are only some of them.
    """

    def __init__(self, items: list[tuple[int, str, str]], of_all: ItemStatistics | None = None):
        parts = [(item, words(question), words(answer)) for item, question, answer in items]
        self.items = [part for part in parts if part[1] or part[2]]
        texts = [question + answer for _, question, answer in self.items]
        seen: dict[str, list[int]] = {}
        for i, text in enumerate(texts):
            for word in set(text):
                seen.setdefault(word, []).append(i)
        if of_all is None:
            lengths = [len(text) for text in texts]
            of_all = ItemStatistics(len(texts), sum(lengths) / max(1, len(texts)), max(lengths, default=0), {word: len(own) for word, own in seen.items()})
        self.stride = max(MIN_STRIDE, of_all.longest)
        impacts: dict[str, list[float]] = {word: [] for word in seen}
        for text in texts:
            own = {}
            for word in set(text):
                holding = of_all.holding[word]
                idf = np.log(1 + (of_all.count - holding + 0.5) / (holding + 0.5))
                times = text.count(word)
                own[word] = idf * times * (K1 + 1) / (times + K1 * (1 - B + B * len(text) / of_all.mean_words))
            total = sum(own.values())
            for word, impact in own.items():
                impacts[word].append(impact / total)

        # The most frequent words come first. They are left out of the first pass
        # as far as no item could get half the threshold from them alone.
        order = sorted(seen, key=lambda word: (-len(seen[word]), word))
        self.from_common = np.zeros(len(texts))
        self.n_common = 0
        for word in order:
            more = self.from_common.copy()
            more[seen[word]] += impacts[word]
            if more.max() >= RETRIEVE / 2:
                break
            self.from_common, self.n_common = more, self.n_common + 1
        self.vocabulary = {word: i for i, word in enumerate(order)}
        self.postings = [Postings(seen[word], impacts[word]) for word in order]
        self.starts = np.cumsum([0, *(len(seen[word]) for word in order)])
        self.all_items = np.array([item for of_term in self.postings for item in of_term.items], dtype=np.int64)
        self.all_impacts = np.array([impact for of_term in self.postings for impact in of_term.impacts])

    def promising(self, terms: np.ndarray) -> np.ndarray:
        """Passages whose rarer words leave some item within reach of the threshold."""
        at = np.flatnonzero(terms >= self.n_common)
        if not len(at):
            return at
        passage = at // self.stride
        pairs = np.concatenate([passage, np.maximum(passage - 1, 0)]) * len(self.vocabulary) + np.tile(terms[at], 2)
        passage, term = np.divmod(np.unique(pairs), len(self.vocabulary))
        count = self.starts[term + 1] - self.starts[term]
        where = np.repeat(self.starts[term] - np.cumsum(count) + count, count) + np.arange(count.sum())
        keys, at = np.unique(np.repeat(passage, count) * len(self.items) + self.all_items[where], return_inverse=True)
        reached = np.bincount(at, self.all_impacts[where]) + self.from_common[keys % len(self.items)]
        return np.unique(keys[reached >= RETRIEVE - _ROUNDING] // len(self.items))

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items whose score for a passage of these terms reaches the threshold."""
        lists = [_Cursor(self.postings[term]) for term in terms]
        found = []
        while lists := sorted((cursor for cursor in lists if cursor.item < _END), key=lambda cursor: cursor.item):
            bound, pivot = 0.0, None
            for cursor in lists:
                bound += cursor.highest
                if bound >= RETRIEVE - _ROUNDING:
                    pivot = cursor.item
                    break
            if pivot is None:
                break
            before = [cursor for cursor in lists if cursor.item <= pivot]
            blocks = [cursor.block(pivot) for cursor in before]
            if sum(highest for highest, _ in blocks) < RETRIEVE - _ROUNDING:
                beyond = min([after for _, after in blocks] + [cursor.item for cursor in lists[len(before) : len(before) + 1]])
                for cursor in before:
                    cursor.move(max(beyond, pivot + 1))
                continue
            score = 0.0
            for cursor in before:
                cursor.move(pivot)
                score += cursor.impact_of(pivot)
                cursor.move(pivot + 1)
            if score >= RETRIEVE - _ROUNDING:
                found.append((pivot, score))
        return found

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """Items found in a text: best score, question overlap and answer overlap."""
        of = words(text)
        if not of or not self.items:
            return {}
        known = self.vocabulary.get
        terms = np.array([known(word, -1) for word in of])
        found: dict[int, tuple[float, float, float]] = {}
        for passage in self.promising(terms).tolist():
            start = passage * self.stride
            cut = slice(start, start + 2 * self.stride)
            distinct = np.unique(terms[cut])
            there = None
            for i, score in self.search(distinct[distinct >= 0].tolist()):
                _, question, answer = self.items[i]
                if len(question) + len(answer) < MIN_WORDS:
                    if f" {' '.join(question + answer)} " in f" {' '.join(of[cut])} ":
                        found[i] = max(found.get(i, (0.0, 0.0, 0.0)), (score, 1.0, 1.0))
                    continue
                there = there or (set(of[cut]), sequences(of[cut]))
                shares = [_found(part, *there) for part in (question, answer)]
                if min(shares) >= OVERLAP:
                    found[i] = max(found.get(i, (0.0, 0.0, 0.0)), (score, *shares))
        return found


def _found(part: list[str], there_words: set[str], there: set[tuple[str, ...]]) -> float:
    """Share of a part's word sequences in a passage; an empty part is always there."""
    wanted = sequences(part)
    if len(part) < SEQUENCE_WORDS:
        return sum(word in there_words for word in part) / len(part) if part else 1.0
    return len(wanted & there) / len(wanted)


class Postings:
    """One term's items in order, their impacts, and the highest impact of each block."""

    def __init__(self, items: list[int], impacts: list[float]):
        self.items, self.impacts = items, impacts
        self.block_highest = [max(impacts[i : i + POSTINGS_PER_BLOCK]) for i in range(0, len(items), POSTINGS_PER_BLOCK)]
        self.highest = max(self.block_highest)


class _Cursor:
    """A place in one term's postings."""

    def __init__(self, postings: Postings):
        self.postings, self.at, self.item, self.highest = postings, 0, postings.items[0], postings.highest

    def move(self, item: int) -> None:
        """Go to the first posting of ``item`` or a later one."""
        if self.item < item:
            self.at = bisect_left(self.postings.items, item, self.at)
            self.item = self.postings.items[self.at] if self.at < len(self.postings.items) else _END

    def impact_of(self, item: int) -> float:
        return self.postings.impacts[self.at] if self.item == item else 0.0

    def block(self, item: int) -> tuple[float, int]:
        """The highest impact in the block that may hold ``item``, and the first item after it."""
        number = bisect_left(self.postings.items, item, self.at) // POSTINGS_PER_BLOCK
        after = (number + 1) * POSTINGS_PER_BLOCK
        highest = self.postings.block_highest[number] if number < len(self.postings.block_highest) else 0.0
        return highest, self.postings.items[after] if after < len(self.postings.items) else _END


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """An item text cut before its last sentence, which is taken as the answer."""
    answer = F.regexp_extract(text, r"(?s)([^.!?\n]*[.!?\s]*)\z", 1)
    return F.substring(text, F.lit(1), F.length(text) - F.length(answer)), answer


def _words_of(text: Column) -> Column:
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(words)

    return split(F.coalesce(text, F.lit("")))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` of every leak.

    ``items`` has ``item_id``, ``question`` and ``answer``.
    """
    spark = docs.sparkSession
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    block = F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(max(1, blocks)))
    held = items.select(block.alias("block"), F.concat(_words_of(F.col("question")), _words_of(F.col("answer"))).alias("words")).where(F.size("words") > 0)
    count, mean, longest = held.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    by_word = held.select("block", F.explode(F.array_distinct("words")).alias("word"))
    holding = by_word.groupBy("word").agg(F.count("*").alias("items"), F.collect_set("block").alias("blocks"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = []
    for i in range(blocks):
        rows = items.where(block == i).select(F.col("item_id").cast("long"), "question", "answer").collect()
        known = dict(holding.where(F.array_contains("blocks", i)).select("word", "items").collect())
        index = spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in rows], ItemStatistics(count, mean or 0.0, longest or 0, known)))

        def searched(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [
                    (doc.as_py(), index.value.items[item][0], *shares)
                    for doc, text in zip(batch.column(0), batch.column(1))
                    for item, shares in index.value.leaks(text.as_py()).items()
                ]
                columns = zip(*hits) if hits else [[]] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(columns, kinds)],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        found.append(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(searched, schema))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def drop_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    rows = Workspace(docs.sparkSession, "leaks").keep_whole_rows(docs)
    texts = rows.select("row_number", F.col(f"doc.`{text_col}`").alias("text"))
    leaked = find_leaks(texts, items, "row_number", "text").select(F.col("doc_id").alias("row_number")).distinct()
    return rows.join(leaked, "row_number", "left_anti").select("doc.*")
