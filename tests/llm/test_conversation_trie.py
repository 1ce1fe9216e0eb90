"""Trie of conversations against a brute-force version. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tickwise.llm import conversation_trie as trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def expected(conversations):
    """Nodes of conversations given as lists of (role, text), by following every beginning."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = {x[: len(node) + 1] for x in below if len(x) > len(node)}
        leaves = [x for x in below if not any(y[:-1] == x for y in below if y)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        listed = ",".join(str(c) for c in sorted(ends[node])).encode()
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(listed).hexdigest()))
    return sorted(rows, key=str)


def conversations(seed, count, longest):
    pick = random.Random(seed)
    turns = [("user", "a"), ("user", "é漢"), ("", "b"), ("assistant", "a")]
    return {10 * n - 30: [pick.choice(turns) for _ in range(pick.randrange(longest + 1))] for n in range(count)}


@pytest.mark.parametrize("blocks", [1, 2, 7, 23])
def test_nodes_equal_brute_force(spark, blocks):
    made = conversations(blocks, 60, 5) | {9_999: [("user", "a")] * 300, 2**40: [], 2**41: []}
    rows = [(conv, n, *turn) for conv, turns in made.items() for n, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in made] + [(None,)], "conv_id bigint")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(blocks))
    try:
        found = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, found), key=str) == expected(made)


def test_odd_rows(spark):
    rows = [
        (1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (1, 0, "user", "b"),  # null turn first, then b, x, x
        (2, 5, "", ""), (2, 7, "user", "b"), (None, 0, "user", "x"),
    ]
    clashing = "conv_id bigint, turn bigint, role string, text string"
    turns = spark.createDataFrame(rows, clashing).selectExpr("*", "'?' as chain", "1 as depth", "2 as n_convs", "3 as block")
    made = {1: [("", ""), ("user", "b"), ("user", "x"), ("user", "x")], 2: [("", ""), ("user", "b")]}
    assert sorted(map(tuple, trie.conversation_trie(turns).collect()), key=str) == expected(made)
    assert trie.conversation_trie(turns.limit(0)).count() == 0


def test_many_equal_conversations_are_listed_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(trie, "PIECE_BYTES", 100)
    made = {conv: [("user", "a")] for conv in range(500)}
    turns = spark.createDataFrame([(conv, 0, "user", "a") for conv in made], SCHEMA)
    assert sorted(map(tuple, trie.conversation_trie(turns).collect()), key=str) == expected(made)
