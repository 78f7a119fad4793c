"""Conversation prefixes against a trie built in plain Python.  All turns are made up."""

import hashlib
import random

import pytest

from dinerflow.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, id string, depth int"


def plain_trie(rows, silent=()):
    """The report for every node, from sets of members."""
    talks = {c: [] for c in silent}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    below = {node: [n for n in members if n and n[:-1] == node] for node in members}
    out = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        ends = ",".join(str(c) for c in sorted(members[node]) if talks[c] == node)
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                     sum(out[n][5] for n in below[node]) or 1, saved + sum(out[n][6] for n in below[node]),
                     hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=str)


def random_turns(seed):
    draw = random.Random(seed)
    turn = lambda i: (i, draw.choice(["user", "assistant"]), draw.choice(["yes", "no", "é日", ""]))
    rows = [(c, *turn(i), "own", 1) for c in range(60) for i in range(draw.randrange(1, 11))]
    common = [(c, i, "user", f"same {i}", None, None) for c in range(100, 130) for i in range(9)]  # copies
    long = [(c, i, "user", "x" if i < 40 + c else "y", None, None) for c in (200, 201) for i in range(60)]
    return [*rows, *common, *long, (300, None, None, None, None, None), (301, None, "user", None, None, None),
            (302, 5, "user", "z" * 50_000, None, None), (None, 1, "user", "yes", None, None)]


@pytest.mark.parametrize("span", [4096, 8])  # with a small span, long conversations are ordered in several pieces
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, span):
    monkeypatch.setattr(prefix_trie, "SPAN", span)
    rows, silent = random_turns(1), [400, 401]
    ids = spark.createDataFrame([(c,) for c in sorted({r[0] for r in rows if r[0] is not None}) + silent], "conv_id long")
    got = prefix_trie.prefix_report(spark.createDataFrame(rows, TURNS), ids).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(rows, silent)


def test_repeated_turns_count_as_turns_and_no_conversation_has_no_node(spark):
    rows = [(1, 1, "user", "a", None, None)] * 3 + [(2, 1, "user", "a", None, None)]
    assert sorted(map(tuple, prefix_trie.prefix_report(spark.createDataFrame(rows, TURNS)).collect()), key=str) == plain_trie(rows)
    assert prefix_trie.prefix_report(spark.createDataFrame([], TURNS)).count() == 0
