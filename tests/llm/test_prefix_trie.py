"""The conversation trie against one built turn by turn. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from marketlens.llm.queries import trie_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def _expected(conversations):
    """Every node from the plain definition, by walking all prefixes."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    rows = set()
    for path, convs in members.items():
        subtree = [p for p in members if p[: len(path)] == path]
        children = [p for p in subtree if len(p) == len(path) + 1]
        leaves = [p for p in subtree if not any(q[:-1] == p for q in subtree if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p)
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()
        rows.add((min(convs), len(path), parent, len(convs), len(children), len(leaves), saved, digest))
    return rows


def _check(spark, conversations, rows=None):
    rows = rows or [(conv, at, role, text, "x") for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    everyone = spark.createDataFrame([(conv,) for conv in conversations], "conv_id long")
    got = [tuple(row) for row in trie_nodes(turns, everyone).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(conversations)


def test_random_conversations(spark):
    pick = random.Random(5)
    conversations = {conv: [("user", pick.choice("ab") * 3) for _ in range(pick.randint(0, 5))] for conv in range(-3, 120)}
    _check(spark, conversations)


def test_long_shared_beginnings(spark):
    same = [("user" if i % 2 else "assistant", f"turn {i} ünï") for i in range(40)]
    conversations = {conv: same[:17] + [("user", str(conv % 3))] * (conv % 4) for conv in range(20)}
    _check(spark, conversations | {30: same, 31: same, 32: same[:8], 33: same[:16], 34: [], 35: same[:9] + same})


def test_nulls_and_order(spark):
    rows = [(1, 2, "user", "b", ""), (1, None, None, "a", ""), (1, 3, "user", None, ""), (None, 1, "user", "lost", ""), (2, 0, "", "a", "")]
    _check(spark, {1: [("", "a"), ("user", "b"), ("user", "")], 2: [("", "a")]}, rows)


def test_no_conversations(spark):
    assert trie_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
