"""The conversation trie against a plain one in memory. All chats are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealerlake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def expected(rows) -> list[tuple]:
    """Every node from the whole list of its members."""
    listed = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            listed[conv_id].append(((turn is not None, turn or 0), (role or "", text or "")))
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv_id, turns in sorted(listed.items()):
        path = tuple(t for _, t in sorted(turns, key=lambda t: t[0]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    nodes = []
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        nodes.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in under), sum(n not in inner for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n),
            hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(nodes, key=str)


def found(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=str)


@pytest.fixture(scope="module")
def chats():
    """Shared openings of all lengths, many copies of one conversation, nulls, and repeated rows."""
    rng = np.random.default_rng(5)
    rows = [(int(c), t, ("user", "assistant")[t % 2], "abc"[rng.integers(3)] * int(rng.integers(1, 3)))
            for c in range(150) for t in range(rng.integers(1, 7))]
    rows += [(c, t, "user", f"hello {t}") for c in range(1000, 1300) for t in range(4)]
    return [*rows, (2000, None, None, None), (2000, 1, "user", "ü" * 70_000), (2001, 1, None, ""), (2001, None, "", None),
            (2002, 3, "user", "hm"), (2002, 3, "user", "hm"), (None, 1, "user", "lost"), (-5, 0, "user", "a")]


@pytest.mark.parametrize("shards", ["1", "8", "60"])
def test_trie_matches_a_plain_one(spark, chats, shards):
    """Many small shards make most common nodes span borders."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", shards)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        turns = spark.createDataFrame(chats, SCHEMA).select("*", *[F.lit(0).alias(c) for c in ("path", "node", "depth")])
        assert found(conversations.prefix_trie(conversations.gather(turns))) == expected(chats)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_ids_of_a_common_node_are_hashed_in_parts(spark, chats, monkeypatch):
    monkeypatch.setattr(conversations, "CHUNK_IDS", 7)
    gathered = conversations.gather(spark.createDataFrame(chats, SCHEMA))
    assert found(conversations.prefix_trie(gathered)) == expected(chats)


def test_conversations_without_turns(spark):
    gathered = conversations.gather(spark.createDataFrame([(3, 1, "user", "hi")], SCHEMA))
    empty = gathered.select(F.lit(2).cast("long").alias("conv_id"), F.slice("path", 1, 0).alias("path"))
    root, leaf = sorted(conversations.prefix_trie(gathered.unionByName(empty)).collect(), key=lambda r: r.depth)
    assert (root.conv_id, root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (2, 2, 1, 1, 0)
    assert root.ends_sha256 == hashlib.sha256(b"2").hexdigest() and (leaf.conv_id, leaf.parent_conv_id) == (3, 2)
    alone = conversations.prefix_trie(empty).collect()
    assert [(r.depth, r.n_leaves, r.n_children) for r in alone] == [(0, 1, 0)]
    assert conversations.prefix_trie(gathered.limit(0)).count() == 0
