"""The tree of conversation beginnings against a plain version. All turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from reelhouse.llm.prefixes import prefix_tree

TURNS = "conv_id long, turns array<struct<role:string,text:string>>, path string"


def plain_tree(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(key)
        ends[path].append(key)
    below = defaultdict(list)
    for node in members:
        for depth in range(len(node) + 1):
            below[node[:depth]].append(node)
    parents = {node[:-1] for node in members if node}
    rows = []
    for node, keys in members.items():
        under = below[node]
        rows.append(
            (
                min(keys),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(keys),
                sum(len(x) == len(node) + 1 for x in under),
                sum(x not in parents for x in under),
                sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in under if x),
                sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
            )
        )
    return sorted(rows, key=str)


def conversations():
    """Made-up chats: a common first turn, many copies, long ones, and missing roles, texts and turns."""
    pick = random.Random(5)
    rows = []
    for key in range(300):
        turns = [(pick.choice(["user", "bot"]), pick.choice("abcé")) for _ in range(pick.randrange(6))]
        if key % 3 == 0:
            turns = [("user", "hello"), *turns]
        if key % 4 == 0:
            turns = [("user", "hello"), ("bot", "how can I help?"), ("user", "bye")]
        rows.append((key, turns))
    long = [("user", f"turn {k}") for k in range(60)]
    rows += [(1000, long), (1001, long[:40]), (1002, []), (1003, None), (1004, [(None, None)]), (1005, [("", "")])]
    return rows


@pytest.mark.parametrize("shard_turns", [40, 100_000])
def test_tree_equals_the_plain_one(spark, shard_turns):
    rows = conversations()
    df = spark.createDataFrame([(*r, "clash") for r in rows], TURNS).repartition(5)
    found = prefix_tree(df, "conv_id", "turns", shard_turns)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_tree(rows)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS), "conv_id", "turns").collect() == []
