"""Formatting reply trees as training conversations.

A tree holds messages that answer each other.  Self-joins enumerate the path from every
last message up to its root; each round doubles the distance covered, so long threads
take few rounds.  Branches of a tree are ranked by score, and each chosen path becomes
one text.  Everything is written with built-in column functions.

A turn is written ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts every
``<|`` gets one more ``|``, so they never contain a marker and can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallystream.llm.storage import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|", "<||")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|\|", "<|")


def root_paths(messages: DataFrame) -> DataFrame:
    """All paths from roots to leaves in ``messages`` (tree, message, parent).

    Returns tree, leaf, message and depth (distance from the leaf).  A message whose parent
    is null or missing is a root.  Messages that answer each other in a circle have no
    root; they and what hangs on them are left out.
    """
    nodes = messages.select("tree", "message", "parent")
    inner = nodes.select("tree", F.col("parent").alias("message")).distinct()
    up = stored(nodes.join(nodes.select("tree", F.col("message").alias("parent")), ["tree", "parent"]).select("tree", "message", F.col("parent").alias("above")))
    paths = stored(nodes.join(inner, ["tree", "message"], "left_anti").select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("depth")))
    count, step = nodes.count(), 1
    while step <= count and not up.isEmpty():
        further = paths.join(up, ["tree", "message"]).select("tree", "leaf", F.col("above").alias("message"), (F.col("depth") + step).alias("depth"))
        paths = stored(paths.union(further))
        up = stored(up.join(up.toDF("tree", "above", "top"), ["tree", "above"]).select("tree", "message", F.col("top").alias("above")))
        step *= 2
    endless = up.select("tree", F.col("message").alias("leaf"))
    return paths.join(endless, ["tree", "leaf"], "left_anti")


def formatted_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best paths of each tree in ``messages``, each as one text.

    ``messages`` has tree, message (unique in its tree), parent, role, text and score.  A
    branch's score is the sum over its messages, nulls counting as zero; ties go to the
    smaller leaf.  Null roles and texts are empty.  Returns tree, leaf, rank, score, n_turns,
    formatted, and loss_spans: where in ``formatted`` the assistant's texts lie, as start
    (from 0) and length in code points.
    """
    keys = ["tree", "message"]
    paths = root_paths(messages).join(messages.select(*keys, "role", "text", "score"), keys)
    ranked = paths.groupBy("tree", "leaf").agg(F.coalesce(F.sum("score"), F.lit(0)).alias("score"))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))).where(F.col("rank") <= branches)

    role, text = (escaped(F.coalesce(c, F.lit(""))) for c in ("role", "text"))
    turns = paths.drop("score").select("tree", "leaf", "depth", "role", F.concat(F.lit(TURN), role, F.lit(TEXT)).alias("head"), text.alias("body"))
    size = F.char_length("head") + F.char_length("body") + len(END)
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.char_length("head"))
    span = F.when(F.col("role") == "assistant", F.struct("start", F.char_length("body").cast("long").alias("length")))
    turn = F.struct((-F.col("depth")).alias("at"), F.concat("head", "body", F.lit(END)).alias("piece"), span.alias("span"))
    whole = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.join(ranked, ["tree", "leaf"]).select(
        "tree",
        "leaf",
        "rank",
        "score",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.piece", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Every conversation of ``conversations`` (conv_id, turn, role, text) as one text.

    Each row answers the one before it by turn, so a conversation is a tree with a single
    branch.  Rows with equal turns, repeated ones too, follow each other by role and text.
    Rows without conv_id form one conversation.  Returns conv_id, n_turns, formatted and
    loss_spans.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = conversations.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), place.alias("message"), "role", "text")
    messages = stored(messages.withColumns({"parent": F.col("message") - 1, "score": F.lit(0)}))
    id_type = conversations.schema["conv_id"].dataType
    return formatted_branches(messages).select(F.nullif("tree", F.lit("")).cast(id_type).alias("conv_id"), "n_turns", "formatted", "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as structs of role and text."""
    pieces = F.slice(F.split(formatted, r"<\|end\|>"), 1, F.size(F.split(formatted, r"<\|end\|>")) - 1)
    parts = F.transform(pieces, lambda p: F.split(F.substring(p, len(TURN) + 1, 2**31 - 1), r"<\|text\|>"))
    return F.transform(parts, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))


def read_loss(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, without escapes, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
