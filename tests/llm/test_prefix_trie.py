"""The prefix tree of conversations against one built turn by turn."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketpanel.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, k1 string, depth string"


def plain_tree(conversations):
    """The expected nodes, from lists of (role, text) by conversation id."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
        ends[tuple(turns)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {
        (convs[0], len(node)): (members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node],
                                hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest() if node in ends else None)
        for node, convs in members.items()
    }


def spark_tree(turns, ids=None):
    paths = prefix_trie.trace_paths(turns, ids)
    nodes = prefix_trie.summarise_nodes(paths).join(prefix_trie.digest_ends(paths), ["k1", "k2"], "left")
    rows = nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("band", [2, 3, 32])
def test_nodes_and_totals_equal_a_plain_tree(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    # Made-up turns: shared openings, copies, one path inside another, and a few long conversations.
    made = {i: [("user", "abcd"[: i % 3 + 1]), ("bot", "x" * (i % 2)), *[("user", str(i % 4))] * (i % 5)] for i in range(40)}
    made |= {50: [("user", "a")] * 19, 51: [("user", "a")] * 23, 52: [("user", "a")] * 19, 53: [("", "")]}
    rows = [(c, t, role, text, "clash", "clash") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*made, 90, 91, 91, None]], "conv_id long")
    assert spark_tree(spark.createDataFrame(rows[::-1], SCHEMA), ids) == plain_tree(made | {90: [], 91: []})


def test_missing_values_and_repeated_rows(spark):
    rows = [(1, None, None, "first", "", ""), (1, 0, "user", None, "", ""), (1, 0, "user", None, "", ""),
            (2, 5, "", "first", "", ""), (2, 6, "user", "", "", ""), (None, 0, "user", "lost", "", "")]
    wanted = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")]}
    assert spark_tree(spark.createDataFrame(rows, SCHEMA)) == plain_tree(wanted)


def test_no_conversations_no_nodes(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert spark_tree(nothing) == {}
    assert prefix_trie.trace_paths(nothing).where(F.lit(True)).count() == 0
