"""Prefix tries of conversations, from vertical bitmaps.

Conversations that begin with the same turns share the nodes of these turns, as a cache of
processed prefixes would.  Conversations are cut into shards of neighbouring ids.  In a shard,
each (position, turn) has a bitset of the conversations that hold this turn there.  Going depth
first, the bitset of a node and the bitsets of the next position give its children, and the
number of set bits the node's members.  Spark then adds up what the shards say about a node.

A node belongs to its smallest member.  That member also owns all nodes that follow on its own
path, so the nodes of one owner form a chain, and sums over subtrees need one row for each
chain and node above it instead of one for each pair of nodes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tallystream.llm.storage import stored

#: Conversations in one shard, and rows after which a shard ends with the conversation at hand.
SHARD, SHARD_ROWS = 4096, 500_000

#: Rows of one parent are spread over so many groups where children look up its owner.
SPREAD = 16

ROOT = b"\0" * 16
NODE = "key binary, parent binary, depth long, words long, members long, first long, ends array<long>, path array<binary>"
_ARROW = pa.schema([("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("words", pa.int64()), ("members", pa.int64()), ("first", pa.int64()), ("ends", pa.list_(pa.int64())), ("path", pa.list_(pa.binary()))])


def shard_nodes(table: pa.Table) -> pa.RecordBatch:
    """The trie of whole conversations, sorted by id and position.

    ``ends`` holds the conversations that stop at a node.  ``path`` holds the keys from the root
    to the node where its first member stops there, and is null elsewhere.
    """
    conversation, turn = table["conversation"].to_numpy(), table["turn"].to_pylist()
    words = table["words"].to_numpy()
    start = np.flatnonzero(np.r_[True, conversation[1:] != conversation[:-1]])
    ids, begin = conversation[start].tolist(), start.tolist()
    postings: defaultdict = defaultdict(int)
    ends: defaultdict = defaultdict(int)
    for c, (a, b) in enumerate(zip(begin, [*begin[1:], len(turn)])):
        length = 0 if turn[a] is None else b - a
        for depth in range(length):
            postings[depth, turn[a + depth]] |= 1 << c
        ends[length] |= 1 << c

    out: list[list] = [[] for _ in _ARROW]
    above: dict[bytes, bytes | None] = {}
    stack = [((1 << len(ids)) - 1, 0, ROOT, None, 0)]
    while stack:
        members, depth, key, parent, n_words = stack.pop()
        above[key] = parent
        stopped, rest, first = members & ends.get(depth, 0), members, _lowest(members)
        path = None
        if stopped >> first & 1:
            path, at = [], key
            while at is not None:
                path.append(at)
                at = above[at]
            path.reverse()
        for column, value in zip(out, (key, parent, depth, n_words, members.bit_count(), ids[first], [ids[c] for c in _bits(stopped)], path)):
            column.append(value)
        rest ^= stopped
        while rest:
            row = begin[_lowest(rest)] + depth
            child = rest & postings[depth, turn[row]]
            stack.append((child, depth + 1, hashlib.md5(key + turn[row]).digest(), key, int(words[row])))
            rest ^= child
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(out, _ARROW)], schema=_ARROW)


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int):
    while bits:
        yield (at := _lowest(bits))
        bits &= bits - 1


def _shards(batches):
    parts, seen, rows, last = [], 0, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, done = batch.column("conversation").to_numpy(), 0
        for at in np.flatnonzero(np.r_[last is None or ids[0] != last, ids[1:] != ids[:-1]]).tolist():
            if seen == SHARD or rows + at - done > SHARD_ROWS:
                yield shard_nodes(pa.Table.from_batches([*parts, batch.slice(done, at - done)]))
                parts, seen, rows, done = [], 0, 0, at
            seen += 1
        parts.append(batch.slice(done))
        rows, last = rows + batch.num_rows - done, ids[-1]
    if parts:
        yield shard_nodes(pa.Table.from_batches(parts))


def _end_digests(batches):
    """SHA-256 of each node's stopped conversations, in order; reads one list at a time."""
    key = digest = None
    for batch in batches:
        out = []
        for node, ends in zip(batch.column("key").to_pylist(), batch.column("ends")):
            text = ",".join(map(str, ends.values.to_pylist()))
            if node == key:
                digest.update(b"," + text.encode())
            else:
                if key is not None:
                    out.append((key, digest.hexdigest()))
                key, digest = node, hashlib.sha256(text.encode())
        yield _pairs(out)
    if key is not None:
        yield _pairs([(key, digest.hexdigest())])


def _pairs(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], names=["key", "ends_sha256"])


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All nodes of the trie of ``turns`` (conversation, position, role, text).

    Turns are ordered by position; turns at one position by a digest of role and text, and
    repeated rows are turns of their own.  Null roles and texts are empty.  A row with a null
    position stands for a conversation without turns and adds none to one with turns.  Rows
    without a conversation are left out.  An empty table gives no nodes.  Other columns are ignored.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves
    (nodes without children in the subtree), saved_tokens (words that need no second processing
    in the subtree) and ends_sha256 (digest of the comma-joined ids that stop at the node).  One
    conversation's digests of turns, but not its texts, must fit into the memory of a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where(F.col("conversation").isNotNull()).select(
        F.col("conversation").cast("long").alias("conversation"),
        "position",
        F.when(F.col("position").isNotNull(), F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))).alias("turn"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    # With turns sorted first, a row without a position is the first of a conversation only if it has none.
    whole = slim.withColumn("turns", F.count("turn").over(Window.partitionBy("conversation"))).where("turn is not null or turns = 0").drop("turns")
    ordered = whole.repartitionByRange("conversation").sortWithinPartitions("conversation", "position", "turn")
    parts = stored(ordered.mapInArrow(_shards, NODE))

    merged = parts.groupBy("key").agg(
        F.min("first").alias("conv_id"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.first("words").alias("words"), F.sum("members").alias("n_convs"), F.sum(F.size("ends")).alias("stopped"),
    )
    children = merged.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    counted = merged.join(children, "key", "left").fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).withColumn("leaf", (F.col("n_children") == 0).cast("long"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    nodes = stored(counted.withColumn("own_saved", F.sum("saved").over(below)).withColumn("own_leaves", F.sum("leaf").over(below)))

    # Each chain hangs from the node above its top, and adds its sums to all nodes up to the root.
    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    paths = parts.where("path is not null").select(F.col("first").alias("conv_id"), "path")
    hung = stored(chains.where("top > 0").join(paths, "conv_id").select("conv_id", "top", "saved", "leaves", F.slice("path", F.lit(1), F.col("top").cast("int")).alias("above")))
    sums = hung.select(F.explode("above").alias("key"), "saved", "leaves").groupBy("key").agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))

    spread = F.pmod(F.xxhash64("conv_id"), F.lit(SPREAD)).alias("part")
    forks = nodes.where("n_children > 1 or (n_children = 1 and stopped > 0)").select("key", F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("part"))
    tops = hung.select("conv_id", F.col("top").alias("depth"), F.element_at("above", -1).alias("key"), spread).join(forks, ["key", "part"]).select("conv_id", "depth", "parent_conv_id")

    stops = parts.where(F.size("ends") > 0).select("key", F.element_at("ends", 1).alias("start"), "ends")
    digests = stops.repartition("key").sortWithinPartitions("key", "start").select("key", "ends").mapInArrow(_end_digests, "key binary, ends_sha256 string")
    return (
        nodes.join(sums, "key", "left")
        .join(digests, "key", "left")
        .join(tops, ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            (F.col("own_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("own_saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
