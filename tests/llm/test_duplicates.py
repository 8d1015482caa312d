"""Exact, near and line duplicates against brute force on small made-up texts."""

import random
import time
import tracemalloc
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from marketlens.llm.components import connected_components
from marketlens.llm.decontaminate import drop_leaks
from marketlens.llm.exact_dedup import drop_duplicates, mark_duplicates
from marketlens.llm.jaccard_join import drop_near_duplicates, shingles, similar_documents
from marketlens.llm.workspace import Workspace, released


def _texts():
    """Copies, prefixes of each other, and near copies of long and short texts."""
    pick = random.Random(3)
    base = [" ".join(pick.choice("abcdefghijklmnopqrst") * 3 for _ in range(n)) for n in (3, 5, 40, 200, 2000)]
    texts = [None, "", "", " ", "one", "ONE", "a b c d e", "A B\tc d e", *base, *base[2:], base[3] + "x", base[4][:-1]]
    for text in base[2:4]:
        for _ in range(12):
            words = text.split()
            for _ in range(pick.randint(1, 4)):
                words[pick.randrange(len(words))] = pick.choice(["new", "other"])
            texts.append(" ".join(words))
    return list(enumerate(texts))


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_groups(spark):
    rows = [(i, text, "x") for i, text in _texts()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    members = defaultdict(list)
    for i, text, _ in rows:
        members[text or ""].append(i)
    got = {row["doc_id"]: (row["keep_id"], row["group_size"], row["kept"]) for row in mark_duplicates(docs).collect()}
    assert got == {i: (max(group), len(group), i == max(group)) for group in members.values() for i in group}
    left = drop_duplicates(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {max(g) for g in members.values()}


def test_exact_dedup_of_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    assert Counter(tuple(r) for r in drop_duplicates(docs).collect()) == Counter([(1, "a"), (None, "b")])
    assert mark_duplicates(docs.limit(0)).count() == 0


def test_similar_groups_equal_brute_force(spark):
    rows = _texts()
    sets = {i: _shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, x in sets.items():
            for j, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y) and group[j] > group[i]:
                    group[j], changed = group[i], True
    docs = spark.createDataFrame([(i, text, 0) for i, text in rows], "doc_id long, text string, node long")
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    left = drop_near_duplicates(docs)
    assert sorted(left.columns) == sorted(docs.columns)
    assert {r["doc_id"] for r in left.collect()} == set(group.values())


def _stored(monkeypatch):
    """The tables that operators store from now on, each as a list of its rows."""
    tables, keep = [], Workspace.keep

    def noted(self, df, *args, **options):
        kept = keep(self, df, *args, **options)
        tables.append(kept.collect())
        return kept

    monkeypatch.setattr(Workspace, "keep", noted)
    return tables


def test_full_sets_are_stored_only_for_close_pairs(spark, monkeypatch):
    # Made-up texts: two near copies, and others that share no more than a passage with one another.
    passage = " ".join(f"shared{i}" for i in range(8))
    near = " ".join(f"near{i}" for i in range(60))
    texts = [near, near + " more", *[passage + " " + " ".join(f"own{n}x{i}" for i in range(40)) for n in range(20)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tables = _stored(monkeypatch)
    assert {r["id"]: r["component_id"] for r in similar_documents(docs).collect()} == {i: i if i != 1 else 0 for i in range(22)}
    assert sum("shingles" in row for table in tables for row in table) == 2


def test_exact_dedup_stores_a_text_once(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "x" * 100 + "end", "a")], "doc_id long, text string, source string")
    tables = _stored(monkeypatch)
    assert [tuple(r) for r in drop_duplicates(docs).collect()] == [(1, "x" * 100 + "end", "a")]
    assert [str(row).count("end'") for table in tables for row in table] == [1]


def test_hashed_words_are_not_kept():
    shingles("first")
    tracemalloc.start()
    try:
        assert len(shingles(" ".join(map(str, range(50_000))))) == 49_996
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_similar_documents_of_empty_and_odd_tables(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark.createDataFrame([], schema)).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)], schema)
    got = Counter(tuple(r) for r in similar_documents(docs).collect())
    assert got == Counter({(None, 2, 7): 1, (7, 2, 7): 2, (None, 0, None): 1})


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Workspace(spark, "test"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 160)}


def test_shuffle_files_go_once_their_result_is_stored(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    with released():
        Workspace(spark, "test").keep(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count())
    for _ in range(50):
        if not (left := shuffled() - before):
            break
        time.sleep(0.1)
    assert not left


def test_rows_with_null_and_repeated_ids_are_dropped_one_by_one(spark):
    copy, clean = "one two three four five six seven eight nine ten", "some other text that is like nothing else in this table"
    docs = spark.createDataFrame([(None, copy), (7, copy), (7, copy), (9, copy), (9, clean), (None, None)], "doc_id long, text string")
    rows = Counter(tuple(r) for r in drop_near_duplicates(docs).collect())
    assert rows == Counter([(7, copy), (9, clean), (None, None)])
    items = spark.createDataFrame([(1, copy, "")], "item_id long, question string, answer string")
    assert Counter(tuple(r) for r in drop_leaks(docs, items).collect()) == Counter([(9, clean), (None, None)])
