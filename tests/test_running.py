"""The distributed running maximum against a brute-force scan."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystream.operators.running import running_max


def brute(pdf, seg):
    before, seen = [], []
    for r in pdf.itertuples():
        grp = pdf if seg is None else pdf[pdf.s == r.s]
        earlier = grp[grp.o < r.o].v
        upto = grp[grp.o <= r.o].v
        before.append(None if earlier.empty else int(earlier.max()))
        seen.append(int(upto.max()))
    out = pdf.copy()
    out["max_before"] = before
    out["max_seen"] = seen
    return out


def check(spark, rows, seg, blocks):
    pdf = pd.DataFrame(rows, columns=["s", "o", "v", "x"])
    df = spark.createDataFrame(pdf, "s string, o long, v long, x double")
    got = running_max(df, "v", ["o"], seg, num_blocks=blocks).toPandas()
    exp = brute(pdf, seg)
    key = ["s", "o", "v"]
    got = got.sort_values(key).reset_index(drop=True)
    exp = exp.sort_values(key).reset_index(drop=True)
    assert len(got) == len(exp)
    for a, b in zip(got.max_before, exp.max_before):
        assert (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and int(a) == int(b))
    assert (got.max_seen.to_numpy() == exp.max_seen.to_numpy()).all()
    return got


def test_global_and_segmented_with_ties(spark):
    random.seed(5)
    rows = [(random.choice("abc"), random.randint(0, 300), random.randint(-500, 500), 1.0) for _ in range(1500)]
    rows += rows[:30]
    check(spark, rows, None, 7)
    check(spark, rows, "s", 7)


def test_one_hot_segment(spark):
    # One segment holds most rows, so it spans many blocks.
    rows = [("hot", i, (i * 37) % 1000, 0.5) for i in range(3000)] + [("cold", i, i, 0.5) for i in range(10)]
    check(spark, rows, "s", 16)


def test_nan_survives(spark):
    rows = [("a", i, i, float("nan") if i % 3 == 0 else 1.0) for i in range(30)]
    got = check(spark, rows, None, 4)
    assert got.x.isna().sum() == 10


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 20), st.integers(-50, 50)), min_size=1, max_size=60))
def test_property_random(spark, rows):
    check(spark, [r + (0.0,) for r in rows], "s", 3)


def test_growing_maximum_without_exchange_reuse(spark):
    rows = [("a", i, i, 0.0) for i in range(5000)]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        check(spark, rows, "s", 7)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
