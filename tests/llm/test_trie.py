"""Tries equal one that is built prefix by prefix."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from boletim.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string"


def direct(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node],
         tuple(c for c in convs if len(conversations[c]) == len(node)))
        for node, convs in members.items()
    )


def found(turns, conversations=None) -> list[tuple]:
    nodes, ends = trie.prefix_trie(turns, conversations)
    lists = defaultdict(list)
    for r in ends.collect():
        lists[r.node].append(r.ends)
    digests = {r.node: r.ends_sha256 for r in trie.end_digests(ends).collect()}
    for node, parts in lists.items():
        ids = [i for part in sorted(parts) for i in part]
        assert ids == sorted(ids) and digests[node] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return sorted(
        (r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved,
         tuple(i for part in sorted(lists[r.node]) for i in part))
        for r in nodes.collect()
    )


@pytest.mark.parametrize("shard_turns", [4, 16_384])
def test_trie_equals_a_direct_one(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    noise = random.Random(3)
    # Made-up turns: copies, a long conversation and a copy that goes on, empty and missing texts.
    said = [("user", "hello"), ("assistant", "héllo"), ("user", ""), (None, None), ("system", "x" * 50_000)]
    conversations = {c: [noise.choice(said[: 2 + c % 4]) for _ in range(noise.randrange(5))] for c in range(1, 40)}
    conversations |= {c: [said[0], said[1], said[2]] for c in range(50, 70)}
    conversations |= {80: [said[i % 3] for i in range(60)], 81: [said[i % 3] for i in range(70)], 90: []}
    rows = [(c, None if i == 0 else i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    noise.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no conversation")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = direct({c: [(role or "", text or "") for role, text in turns] for c, turns in conversations.items()})
    assert found(turns, ids) == want


def test_repeated_turns_and_no_turns(spark):
    turns = spark.createDataFrame([(c, 0, "user", t) for t in ("b", "a", "a") for c in (1, 2)], SCHEMA)
    assert [(r[1], r[3]) for r in found(turns)] == [(0, 2), (1, 2), (2, 2), (3, 2)]  # ties stand alike in both
    assert found(turns.limit(0)) == []
