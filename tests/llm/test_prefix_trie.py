"""The prefix trie against a brute-force version. All conversations are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from tidewater.llm.prefix_trie import conversation_turns, prefix_nodes

TURNS = "conv_id bigint, turns array<struct<role: string, text: string>>"


def listed_nodes(conversations):
    members, texts = defaultdict(list), dict(enumerate(conversations))
    for i, (_, turns) in texts.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    known = lambda rows: [texts[i][0] for i in rows if texts[i][0] is not None]
    first = lambda node: min(known(members[node]), default=None)
    below = lambda node: [other for other in members if other[:len(node)] == node]
    nodes = []
    for node, rows in members.items():
        children = [other for other in below(node) if len(other) == len(node) + 1]
        leaves = [other for other in below(node) if not any(len(longer) > len(other) for longer in below(other))]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below(node) if other)
        ends = ",".join(map(str, sorted(known(i for i in rows if len(texts[i][1]) == len(node)))))
        nodes.append((first(node), len(node), first(node[:-1]) if node else None, len(rows), len(children), len(leaves), saved,
                      hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


@pytest.mark.parametrize("cells", [1, 40, 2_000_000])
def test_nodes_equal_listed_openings(spark, cells):
    draw = random.Random(5)
    said = [("user", "hi"), ("user", "ho"), ("assistant", "hi"), ("assistant", ""), ("", "été 🙂")]
    conversations = [(i, draw.choices(said, k=draw.choice([0, 1, 2, 3, 4, 9]))) for i in range(-20, 100)]
    conversations += [(7, said), (7, said), (None, said[:2]), (None, said[:1] * 30)] + [(1000 + i, said[:3]) for i in range(50)]
    found = prefix_nodes(spark.createDataFrame(conversations, TURNS).repartition(3), cells)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(listed_nodes(conversations), key=str)


def test_turns_in_order(spark):
    """Null turns come first, repeated rows stay, and nulls are empty; clashing columns don't matter."""
    rows = [(1, 2, "b", "x", 0), (1, None, None, None, 1), (1, 2, "a", "y", 2), (1, 2, "a", "y", 3), (None, 1, "a", "z", 4)]
    given = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, path int")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in conversation_turns(given).collect()}
    assert found == {1: [("", ""), ("a", "y"), ("a", "y"), ("b", "x")], None: [("a", "z")]}


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([], TURNS)).collect() == []
