"""The prefix tree of conversations against one built turn by turn; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from aidledger.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node from its members, children before parents."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        below, found = children[prefix], members[prefix]
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        own = (len(found) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in found if len(conversations[c]) == len(prefix))
        parent = members[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((found[0], len(prefix), parent, len(found), len(below), leaves[prefix], saved[prefix], digest))
    return sorted(rows, key=repr)


def found(spark, conversations, turnless=None):
    rows = [(c, i, r, t, None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return sorted((tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA), turnless).collect()), key=repr)


@pytest.mark.parametrize("batch", [3, 10000])
def test_tree_equals_one_built_turn_by_turn(spark, batch):
    make = random.Random(2)
    turns = [("user", "a"), ("user", "é" * 20), ("assistant", "a"), ("", ""), ("user:", "b")]
    talks = {i - 50: make.choices(turns, k=make.randint(1, 6)) for i in range(300)}
    talks |= {1000 + i: turns[:4] for i in range(60)}  # one very common conversation
    talks[2000] = turns[:2] * 150
    everyone = talks | {3000: [], 3001: []}
    ids = spark.createDataFrame([(i,) for i in everyone], "conv_id long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert found(spark, talks, ids) == expected(everyone)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_nulls_repeated_rows_and_order(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 0, "", ""), (2, 5, "user", "b"), (None, 0, "user", "lost")]
    rows += [(3, 0, "user", "b"), (3, 0, "user", "b")]
    got = prefix_tree(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()
    same = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "b")] * 2}
    assert sorted((tuple(r) for r in got), key=repr) == expected(same)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
