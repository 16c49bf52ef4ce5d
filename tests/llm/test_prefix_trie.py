"""The trie of common beginnings against one built from Python dictionaries. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from wardlens.llm.balanced_trie import find_close
from wardlens.llm.prefix_trie import prefix_trie
from wardlens.llm.queries import shared_beginnings

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, path int"


def plain_trie(conversations):
    """Every node's figures from its members."""
    members, ends = defaultdict(list), defaultdict(list)
    for key, turns in sorted(conversations, key=lambda c: c[0]):
        turns = tuple((r or "", t or "") for r, t in turns or [])
        ends[turns].append(key)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(o) == len(n) + 1 and o[: len(n)] == n for o in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        rows.append((inside[0], len(node), parent, len(inside), len(children), leaves, saved, digest))
    return sorted(rows, key=repr)


def check(spark, conversations, partitions=4):
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in conversations], SCHEMA).repartition(partitions)
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted((tuple(r) for r in shared_beginnings(df).select(names).collect()), key=repr) == plain_trie(conversations)


def test_find_close_against_a_stack():
    rng = random.Random(2)
    for size in (1, 2, 31, 32, 33, 400, 3000):
        bits, depth, left = [], 0, size
        while left or depth:
            if left and (not depth or rng.random() < 0.55):
                bits, depth, left = [*bits, True], depth + 1, left - 1
            else:
                bits, depth = [*bits, False], depth - 1
        waiting, want = [], {}
        for place, opens in enumerate(bits):
            if opens:
                waiting.append(place)
            else:
                want[waiting.pop()] = place
        assert find_close(np.array([True, *bits, False])).tolist() == [len(bits) + 1, *(want[k] + 1 for k in sorted(want))]


def test_random_conversations(spark):
    rng = random.Random(4)
    turns = [("user", "a"), ("user", "bb"), ("assistant", "a"), (None, "ccc"), ("user", None), ("", "ccc")]
    check(spark, [(k, [rng.choice(turns) for _ in range(rng.randrange(7))]) for k in range(150)])


def test_common_beginnings_that_reach_over_many_stretches(spark):
    same = [("user", "hello"), ("assistant", "good day"), ("user", "next")]
    conversations = [(k, same[: 1 + k % 3] + [("user", str(k % 11))] * (k % 2)) for k in range(200)]
    df = spark.createDataFrame([(k, t, "x", 1) for k, t in conversations], SCHEMA)
    want = {(r[0], r[1]): r[2:7] for r in plain_trie(conversations)}
    for turns in (1, 10, 1000):
        nodes, ends = prefix_trie(df, turns)
        names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
        assert {(r[0], r[1]): tuple(r)[2:] for r in nodes.select(names).collect()} == want
        pieces = ends.orderBy("conv_id", "depth", "piece").collect()
        assert sorted(i for r in pieces for i in r.conv_ids) == list(range(200))
        assert len(pieces) > 33 or turns > 10


@pytest.mark.parametrize("conversations", [[], [(5, None)], [(5, []), (3, None)], [(1, [(None, None)]), (2, [])], [(7, [("user", "long " * 50_000)] * 300)]])
def test_odd_tables(spark, conversations):
    check(spark, conversations)


def test_repeated_ids_count_each_and_null_ids_are_left_out(spark):
    df = spark.createDataFrame([(1, [("user", "a")], "", 1), (1, [("user", "a")], "", 1), (None, [("user", "b")], "", 1)], SCHEMA)
    assert {(r.depth, r.n_convs) for r in prefix_trie(df)[0].collect()} == {(0, 2), (1, 2)}
