"""The trie of openings against one built turn by turn."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from carlot.llm import prefix_trie
from tests.llm.plain import sha


def plain_trie(chats):
    """All nodes of (conv_id, [(role, text)]) rows."""
    members = defaultdict(list)
    for conv, turns in chats:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    key = lambda c: (c is not None, c or 0)
    least = {node: min(m, key=key) for node, m in members.items()}
    length = dict((c, len(t)) for c, t in chats)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(m) - 1) * len(node[-1][1].encode()) if node else 0
    ends = lambda node: ",".join("" if c is None else str(c) for c in sorted((c for c in members[node] if length[c] == len(node)), key=key))
    return [(least[n], len(n), least[n[:-1]] if n else None, len(members[n]), children[n], leaves[n], saved[n], sha(ends(n))) for n in members]


def order(rows):
    return sorted((tuple((x is None, x or 0) for x in r) for r in rows), key=str)


@pytest.fixture()
def made_up_chats():
    """Conversations made up for the test: few different turns, so many share their openings; one opening is shared by a third."""
    r = random.Random(4)
    chats = []
    for c in range(400):
        turns = [(r.choice(["user", "assistant"]), r.choice(["", "hi", "ü", "user", "no"])) for _ in range(r.randint(1, 7))]
        chats.append((c * 3, [("user", "hi"), ("assistant", "yes")] + turns if c % 3 == 0 else turns))
    return chats + [(5000 + c, [("user", "same"), ("assistant", "end")]) for c in range(200)] + [(None, [("user", "hi")])]


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_equals_the_plain_one(spark, made_up_chats, shard, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    rows = [(c, i, *t, "other", b"x") for c, turns in made_up_chats for i, t in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string, path binary").repartition(6)
    got = prefix_trie.summarize_trie(prefix_trie.build_prefix_trie(prefix_trie.turn_lists(frame))).collect()
    assert order(got) == order(plain_trie(made_up_chats))


def test_conversations_without_turns_and_nulls(spark):
    chats = spark.createDataFrame([(7, []), (4, None), (9, [("user", "a")])], "conv_id long, turns array<struct<role:string,text:string>>")
    got = prefix_trie.summarize_trie(prefix_trie.build_prefix_trie(chats)).collect()
    assert order(got) == order(plain_trie([(7, []), (4, []), (9, [("user", "a")])]))
    assert prefix_trie.build_prefix_trie(chats.where("false")).nodes.collect() == []
    rows = spark.createDataFrame([(1, None, None, "x"), (1, 0, "user", None), (1, 0, "user", None)], "conv_id long, turn int, role string, text string")
    turns = prefix_trie.turn_lists(rows).first().turns
    assert [tuple(t) for t in turns] == [("", "x"), ("user", ""), ("user", "")]


def test_a_long_conversation(spark):
    long = [("user", f"turn {i}") for i in range(3000)]
    chats = [(1, long), (2, long[:1500] + [("user", "other")])]
    frame = spark.createDataFrame(chats, "conv_id long, turns array<struct<role:string,text:string>>")
    nodes = prefix_trie.build_prefix_trie(frame).nodes
    saved = sum(len(t) for _, t in long[:1500])
    assert [tuple(r) for r in nodes.where("depth in (0, 3000)").orderBy("depth").select("conv_id", "n_convs", "n_leaves", "saved_bytes").collect()] == [(1, 2, 2, saved), (1, 1, 1, 0)]
