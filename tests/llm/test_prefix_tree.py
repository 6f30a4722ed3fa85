"""Prefix trees against plain prefix sets, on small conversations made up for the tests."""

import collections
import hashlib
import random

import pytest

from tunestar.llm import prefix_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(conversations):
    members, ends, children = collections.defaultdict(list), collections.defaultdict(list), collections.defaultdict(set)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], digest(ends[p])) for p, m in members.items())


@pytest.fixture(scope="module")
def conversations():
    """Many with a common first turn, many equal ones, a very long one, and odd roles and texts."""
    pick = random.Random(4)
    found = {i: tuple((pick.choice(["user", ""]), pick.choice(["hi", "é", "", "why?"])) for _ in range(pick.randint(1, 5))) for i in range(-20, 150)}
    found |= {i: (("user", "hi"), ("bot", "hello")) for i in range(200, 420)}
    return found | {500: tuple(("user", f"turn {k % 7}") for k in range(300)), 501: tuple(("user", f"turn {k % 7}") for k in range(299))}


@pytest.mark.parametrize("shard", [7, 10_000])
def test_equals_plain_prefixes(spark, conversations, shard):
    rows = [(c, n if n else None, role or None, text or None, 1, b"x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "no conversation", 1, b"x")], "conv_id long, turn int, role string, text string, depth int, key binary")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", shard)
    try:
        found = prefix_tree.prefix_tree(prefix_tree.turn_lists(table.repartition(5))).select(COLUMNS).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found) == plain_tree(conversations)


def test_conversations_without_turns_and_empty_tables(spark):
    lists = spark.createDataFrame([(3, []), (2, [])], "conv_id long, turns array<struct<code: binary, bytes: bigint>>")
    nothing = hashlib.sha256(b"2,3").hexdigest()
    assert [tuple(r) for r in prefix_tree.prefix_tree(lists).select(COLUMNS).collect()] == [(2, 0, None, 2, 0, 1, 0, nothing)]
    assert prefix_tree.prefix_tree(lists.limit(0)).count() == 0


def test_medians_come_first():
    assert list(prefix_tree.medians_first(7)) == [3, 1, 5, 0, 2, 4, 6]
    assert sorted(prefix_tree.medians_first(100)) == list(range(100))
