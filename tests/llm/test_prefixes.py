"""The prefix trie against a brute-force one over made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from tallystream.llm.prefixes import prefix_trie

TURNS = "conversation long, position int, role string, text string, key string, conv_id int"


def brute_force(rows):
    """All nodes of the trie, one prefix at a time."""
    threads = defaultdict(list)
    for conversation, position, role, text, *_ in rows:
        if conversation is not None:
            threads[conversation] += [(position, role or "", text or "")] if position is not None else []
    threads = {c: [t[1:] for t in sorted(turns, key=lambda t: t[0])] for c, turns in threads.items()}
    members = defaultdict(set)
    for c, turns in threads.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    out = set()
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len((n[-1][1] if n else "").split()) for n in below)
        ends = ",".join(str(c) for c in sorted(held) if len(threads[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(held), len(node), parent, len(held), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("coalesce", ["true", "false"])  # one shard, and one for each partition
def test_same_nodes_as_brute_force(spark, coalesce):
    draw = random.Random(3)
    rows = []
    for c in draw.sample(range(-30, 400), 90):
        # A few texts only, so that prefixes are shared, also between distant ids.
        rows += [(c, p, draw.choice(["user", None]), draw.choice(["a b", "c", "", None]), "x", 1) for p in range(draw.choice([1, 2, 4, 5]))]
        rows += [(c, None, None, None, "x", 1)] * draw.choice([0, 1])
    rows += [(1000 + c, p, "user", f"same {p}", None, None) for c in range(30) for p in range(12)]
    rows += [(2000, None, None, None, None, None), (2001, None, None, None, None, None), (None, 1, "user", "lost", None, None)]
    rows += [(2002, 0, "user", "twice", None, None)] * 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        got = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5)).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_long_conversation_and_empty_table(spark):
    rows = [(1, p, "user", "w " * (p % 3), None, None) for p in range(3000)] + [(2, p, "user", "w " * (p % 3), None, None) for p in range(2000)]
    turns = spark.createDataFrame(rows, TURNS)
    nodes = prefix_trie(turns)
    assert nodes.count() == 3001
    root = nodes.where("depth = 0").first()
    assert (root.n_leaves, root.saved_tokens) == (1, sum(p % 3 for p in range(2000)))
    assert prefix_trie(turns.limit(0)).count() == 0
