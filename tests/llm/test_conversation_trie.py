"""The prefix trie, against one built in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from atelier.llm import conversation_trie
from atelier.llm.text import words_of

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string, node int"


def expected(paths):
    """One tuple per node, from each conversation's list of (role, text)."""
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(paths[c]) == len(node))
        rows.append(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(n[:-1] == node for n in members if n),
                sum(n not in inner for n in below),
                sum((len(members[n]) - 1) * len(words_of(n[-1][1])) for n in below if n),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return rows


@pytest.mark.parametrize("block_turns, hot", [(1, 1000), (3, 2), (4, 10**9)])
def test_equals_a_trie_in_memory(spark, monkeypatch, block_turns, hot):
    monkeypatch.setattr(conversation_trie, "HOT_PARENTS", hot)
    draw = random.Random(7)
    # Made up for the test: chat turns from a tiny vocabulary, so that openings repeat by chance.
    turn = lambda: (draw.choice(["user", "assistant", None, ""]), draw.choice(["hi", "hi there", None, "a b  c", "", "1:hi"]))
    paths = {i: [turn() for _ in range(draw.randint(1, 9))] for i in range(60)}
    same = [turn() for _ in range(8)]
    paths |= {i: same for i in range(100, 140)} | {140: same[:7], 141: [*same, *same, *same], -5: same[:4]}
    rows = [(c, None if k == 0 else k * 2, *t, "x", 1) for c, path in paths.items() for k, t in enumerate(path)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", 1)], SCHEMA)
    others = spark.createDataFrame([(3,), (200,), (201,), (None,)], "conv_id bigint")
    paths |= {200: [], 201: []}
    paths = {c: [(r or "", t or "") for r, t in path] for c, path in paths.items()}
    found = [tuple(r) for r in conversation_trie.prefix_trie(turns, others, block_turns).collect()]
    key = lambda r: (r[1], r[0], str(r))
    assert sorted(found, key=key) == sorted(expected(paths), key=key)


def test_repeated_turns_and_no_conversations(spark):
    turns = spark.createDataFrame([(1, 1, "user", "a")] * 3 + [(2, None, "user", "a")], "conv_id int, turn int, role string, text string")
    rows = {(r.conv_id, r.depth): r.n_convs for r in conversation_trie.prefix_trie(turns).collect()}
    assert rows == {(1, 0): 2, (1, 1): 2, (1, 2): 1, (1, 3): 1}
    assert conversation_trie.prefix_trie(turns.limit(0)).count() == 0
