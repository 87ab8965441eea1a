"""The prefix trie against a plain version that lists every prefix."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from streamtally.llm import conversation_trie
from streamtally.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _found(spark, conversations):
    """Conversations here are made up: single letters said by two roles."""
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]


@pytest.mark.parametrize("width", [1, 3, 16])
def test_nodes_equal_a_plain_version(spark, monkeypatch, width):
    monkeypatch.setattr(conversation_trie, "WIDTH", width)
    rng = random.Random(width)
    turn = lambda: (rng.choice("ua"), rng.choice(["a", "b b", "", "c  d\te"]))
    openings = [[turn() for _ in range(rng.randint(0, 5))] for _ in range(5)]
    conversations = {i * 7: rng.choice(openings) + [turn() for _ in range(rng.choice([0, 0, 1, 2, 6]))] for i in range(120)}
    conversations |= {5000 + i: openings[0] for i in range(60)} | {9000: [turn() for _ in range(40)], 9001: []}
    found = _found(spark, conversations)
    assert len(found) == len(set(found)) and set(found) == _plain_trie(conversations)


def test_one_conversation_in_every_range(spark):
    conversations = {i: [("u", "same words here"), ("a", "x")] for i in range(300)}
    assert set(_found(spark, conversations)) == _plain_trie(conversations)
    assert set(_found(spark, {3: []})) == _plain_trie({3: []})
    assert set(_found(spark, {3: [], 1: []})) == _plain_trie({3: [], 1: []})


def test_odd_turns(spark):
    rows = [(1, 2, "a", "late"), (1, None, None, "first"), (1, 1, "u", None), (2, 0, "", "first"), (2, 0, "", "first"), (None, 0, "u", "nobody"), (3, 0, "u", "x" * 100_000)]
    turns = spark.createDataFrame([(*r, "kept apart") for r in rows], SCHEMA + ", key string")
    want = {1: [("", "first"), ("u", ""), ("a", "late")], 2: [("", "first"), ("", "first")], 3: [("u", "x" * 100_000)]}
    assert {tuple(r) for r in prefix_trie(turns).collect()} == _plain_trie(want)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_turn_ids_follow_the_order_of_digests():
    digests = np.array([[2, 1], [0, 2**63], [2, 1], [0, 5], [2**63, 0]], ">u8")
    assert conversation_trie.turn_ids(digests).tolist() == [2, 1, 2, 0, 3]
