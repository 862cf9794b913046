"""The conversation trie against a plain version that lists every beginning."""

from __future__ import annotations

import hashlib
import random

import pytest

from halftime.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """All node columns from {conv_id: [(role, text), ...]}."""
    members: dict[tuple, list] = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.append((ids[0], len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: shared openings, one chat held by a third of all ids, a long one."""
    draw = random.Random(6)
    words = ["hi", "yes", "no", "été", ""]
    chats = {i: [(("user", "bot")[t % 2], draw.choice(words)) for t in range(draw.randint(1, 6))] for i in range(-5, 150)}
    chats |= {1000 + i: [("user", "same"), ("bot", "again")] for i in range(80)}
    return chats | {5000: [("user", "long")] * 300, 5001: [("user", "long")] * 299 + [("bot", "end")]}


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_equals_plain_trie(spark, conversations, shards):
    rows = [(i, t, role, text, "x") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    known = spark.createDataFrame([(i,) for i in [*conversations, 7000, 7001]], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), known, shards=shards).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(conversations | {7000: [], 7001: []})


def test_odd_rows(spark):
    rows = [(1, 2, "b", "second", None), (1, None, None, "first", None), (1, 2, "b", "second", None), (2, 0, "", "first", None), (3, 1, "a", None, None), (None, 1, "a", "lost", None)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie({1: [("", "first"), ("b", "second"), ("b", "second")], 2: [("", "first")], 3: [("a", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
