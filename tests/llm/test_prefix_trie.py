"""The trie of shared prefixes equals one built prefix by prefix."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerlint.llm import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, path string, depth int"


def conversations():
    """Made-up chats: many share their first turns, some are equal, some have no or odd turns."""
    draw = random.Random(4)
    chats = {}
    for conv_id in range(0, 900, 3):
        first = [("system", "be kind and brief")] if draw.random() < 0.7 else []
        rest = [(draw.choice(["user", "assistant", None]), draw.choice(["a b", "c", "d  e\tf", "", None])) for _ in range(draw.randrange(6))]
        chats[conv_id] = first + rest
    chats[5_000] = [("user", f"turn {i}") for i in range(300)]
    chats[5_001] = chats[5_000][:200]
    return chats


def plain_nodes(chats):
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends) of each prefix."""
    chats = {i: tuple((role or "", text or "") for role, text in turns) for i, turns in chats.items()}
    members = {}
    for i, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(i)
    sums = {p: [0, 0, 0] for p in members}
    for p in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        sums[p][1] += not sums[p][0]
        sums[p][2] += (len(members[p]) - 1) * words
        if p:
            sums[p[:-1]][0] += 1
            sums[p[:-1]][1] += sums[p][1]
            sums[p[:-1]][2] += sums[p][2]
    return sorted(
        (min(members[p]), len(p), min(members[p[:-1]]) if p else -1, len(members[p]), *sums[p], [i for i in sorted(members[p]) if chats[i] == p])
        for p in members
    )


def found_nodes(spark, chats, turns):
    rows = [(i, k if k else None, role, text, "x", 1) for i, own in chats.items() for k, (role, text) in enumerate(own)]
    everyone = spark.createDataFrame([(i,) for i in chats] + [(None,)], "conv_id bigint")
    sequences = prefix_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA).repartition(3), everyone)
    ends = {}
    for r in sorted(sequences.select("sequence", "conv_id").collect(), key=lambda r: r.conv_id):
        ends.setdefault(r.sequence, []).append(r.conv_id)
    nodes = prefix_trie.prefix_nodes(sequences, turns).collect()
    return sorted((*(-1 if v is None else v for v in tuple(n)[:7]), ends.get(n.sequence, [])) for n in nodes)


@pytest.mark.parametrize("turns", [10**6, 200, 1])
def test_nodes_equal_a_plain_trie(spark, turns):
    chats = conversations()
    assert found_nodes(spark, chats, turns) == plain_nodes(chats)


def test_odd_conversations(spark):
    assert found_nodes(spark, {}, 10) == []
    assert found_nodes(spark, {7: [], 3: []}, 10) == [(3, 0, -1, 2, 0, 1, 0, [3, 7])]
    rows = [(1, None, "user", "x"), (1, None, "user", "x"), (1, 0, None, None), (None, 0, "user", "y")]
    nodes = prefix_trie.prefix_nodes(prefix_trie.turn_sequences(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    assert sorted(n.depth for n in nodes.collect()) == [0, 1, 2, 3]


def test_arrays_hold_what_was_put_in():
    """Children of many nodes with far and near turn numbers find places of their own."""
    draw = np.random.default_rng(2)
    trie = prefix_trie.DoubleArray(4)
    parents = np.zeros(1, np.int64)
    for _ in range(4):
        edges = np.unique(np.repeat(parents, 7) << 32 | draw.integers(0, 3_000, 7 * len(parents)))
        trie.add(edges >> 32, edges & 0xFFFFFFFF)
        children = trie.step(edges >> 32, edges & 0xFFFFFFFF)
        assert len(np.unique(children)) == len(edges) and (trie.check[children] == edges >> 32).all()
        assert trie.step(parents, np.full(len(parents), 3_001)).max() == -1
        parents = children[::2]
