"""Conversation prefixes against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from keyedstreams.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
           "saved_tokens", "ends_sha256"]


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = []
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        spare = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(prefix))
        rows.append((convs[0], len(prefix), members[prefix[:-1]][0] if prefix else None,
                     len(convs), sum(1 for q in members if q and q[:-1] == prefix), len(leaves),
                     spare, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.select(COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("range_bytes", [1 << 20, 300])
def test_equals_plain_trie(spark, range_bytes):
    # Invented turns of few words, so that conversations often start alike.
    draw = random.Random(range_bytes)
    conversations = {c: [(draw.choice("ua"), draw.choice(["", "so", "é", "yes"]))
                         for _ in range(draw.choice([0, 1, 2, 3, 3, 9]))]
                     for c in draw.sample(range(9_000), 150)}
    conversations |= {20_000 + c: [("u", "so"), ("a", "yes"), ("u", "é")] for c in range(60)}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids, range_bytes)
    assert found(got) == plain_trie(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, None, "", ""), (2, 3, "user", "a"),
            (None, 0, "user", "lost"), (3, 0, "user", "x" * 70_000), (3, 0, "user", "x" * 70_000)]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA + ", key string")
    want = plain_trie({1: [("", ""), ("user", "a")], 2: [("", ""), ("user", "a")],
                       3: [("user", "x" * 70_000)] * 2})
    assert found(prefix_trie(turns)) == want
    assert found(prefix_trie(turns.limit(0))) == []
