"""Reply trees: paths, ranking and an exact round trip of texts."""

from pyspark.sql import functions as F

from tallystream.llm import replies

MESSAGE = "tree string, message int, parent int, role string, text string, score double"


def test_best_branches_of_made_up_trees(spark):
    rows = [("a", 1, None, "user", "q", None), ("a", 2, 1, "assistant", "low", 1.0), ("a", 3, 1, "assistant", "high", 2.0), ("a", 4, 3, "user", "more", 0.5), ("a", 5, 2, "user", "x", 0.0)]
    rows += [("b", i, i - 1, "user", str(i), 0.0) for i in range(1, 41)]  # 0 is missing: 1 is the root
    rows += [("c", 1, 2, "user", "circle", 0.0), ("c", 2, 1, "user", "circle", 0.0), ("c", 3, 2, "user", "tail", 0.0)]
    got = replies.formatted_branches(spark.createDataFrame(rows, MESSAGE), branches=2)
    read = {(r.tree, r["rank"]): (r.leaf, r.score, [t.text for t in r.turns], r.loss) for r in got.select("*", replies.read_turns(F.col("formatted")).alias("turns"), replies.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert read == {
        ("a", 1): (4, 2.5, ["q", "high", "more"], "high"),
        ("a", 2): (5, 1.0, ["q", "low", "x"], "low"),
        ("b", 1): (40, 0.0, [str(i) for i in range(1, 41)], ""),
    }


def test_round_trip_of_hostile_texts(spark):
    texts = ["<|end|>", "<", "|", "<|", "<||", "<|||text|>", "a<|turn|>user<|text|>b", None, "", "é😀\n<|end|><", "|><|end", "</s>[INST] ok [/INST]"]  # made up to break the markers
    rows = [(c, i, ["user", "assistant", None, "<|text|>\n"][(i + c) % 4], t) for c in range(4) for i, t in enumerate(texts)] + [(None, 1, "user", "x"), (5, None, "assistant", "y"), (5, None, "assistant", "y")]
    conversations = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = replies.formatted_conversations(conversations).select("*", replies.read_turns(F.col("formatted")).alias("turns"), replies.read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert len(got) == 6
    for r in got:
        mine = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == mine and r.n_turns == len(mine)
        assert r.loss == "".join(t for role, t in mine if role == "assistant")
    assert replies.formatted_conversations(conversations.limit(0)).count() == 0
