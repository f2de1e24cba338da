"""The tree of shared conversation beginnings against plain Python, on turns made up for the test."""

import random
from collections import defaultdict

import pytest

from panelrank.llm.prefix_tree import prefix_tree

TURNS = "conv_id long, turn int, role string, text string, node string, depth int"


def plain_tree(conversations):
    """(depth, conv_id) of each node with its parent's conv_id, members, children, leaves below and saved characters."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    below = lambda way: [w for w in members if w[:len(way)] == way]
    children = lambda way: sum(len(w) == len(way) + 1 for w in below(way))
    return {(len(way), min(found)): (min(members[way[:-1]]) if way else None, len(found), children(way), sum(children(w) == 0 for w in below(way)),
                                     sum((len(members[w]) - 1) * len(w[-1][1]) for w in below(way) if w)) for way, found in members.items()}


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_nodes_equal_a_plain_tree(spark, block_turns):
    draw = random.Random(1)
    said = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["a", "bb", "", "é" * 9]))
    conversations = {c: [said() for _ in range(draw.randrange(1, 10))] for c in range(40)}
    conversations |= {c: conversations[3][:5] + conversations[c][:c % 4] for c in range(20, 30)}
    conversations |= {c: conversations[5] for c in range(100, 130)} | {200: [("user", "x" * 100_000)] * 30, 300: []}
    rows = [(c, k if k else None, role or None, text or None, "n", 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost", "n", 1)], TURNS)
    nodes, ends = prefix_tree(turns, spark.createDataFrame([(300,), (3,), (None,)], "conv_id long"), block_turns)
    got = {(r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect()}
    assert got == plain_tree(conversations)
    depths = {r.node: r.depth for r in nodes.collect()}
    assert {r.conv_id: depths[r.node] for r in ends.collect()} == {c: len(turns) for c, turns in conversations.items()}


def test_no_conversations_have_no_nodes(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0
