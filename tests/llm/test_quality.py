"""Quality rules against plain counts and exact binomial sums."""

import math
import random
import re

from pyspark.sql import functions as F

from tallystream.llm import quality


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)


def corpus():
    """Made-up documents: clean ones, ones full of symbols, repeated and odd ones."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(3000):
        bad = i % 5 == 0
        words = [rng.choice("abcdefghij") * rng.randrange(2, 9) + ("###" if bad else "") for _ in range(rng.randrange(25, 40))]
        rows.append((i, " ".join(words), "en" if i % 3 else "de"))
        labels.append((i, int(not bad)))
    odd = [None, "", " \n\n", "é  a b\nx\n x\nx\n", "a b c d e f g h " * 9, "w " * 30, "1 2 3 4 5 6 7 8 9 " + " ".join(map(str, range(20, 60))) + " 1 2 3 4 5 6 7 8 9", "<|>&%$*#"]
    rows += [(5000 + i, t, None) for i, t in enumerate(odd)] + [rows[0], (None, rows[1][1], "xx")]
    return rows, labels + [(None, 1), (0, None), (9999, 0), labels[1]]


def test_counts_and_verdicts(spark):
    rows, labels = corpus()
    got = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    want = [(d, *counted(t)) for d, t, _ in rows]
    assert sorted([tuple(r)[:6] for r in got], key=str) == sorted(want, key=str)
    for r in got:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        if r.doc_id is not None and r.doc_id < 3000:
            assert r.kept == (r.doc_id % 5 != 0)


def test_binomial_tail(spark):
    cases = [(k, n) for n in (1, 7, 300, 20_000) for k in range(0, 60, 3) if k < 0.01 * n] + [(0, 5)]
    row = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality.at_most(F.col("k"), F.col("n"), 0.01).alias("p"))
    for r in row.collect():
        exact = sum(math.exp(math.lgamma(r.n + 1) - math.lgamma(j + 1) - math.lgamma(r.n - j + 1) + j * math.log(0.01) + (r.n - j) * math.log(0.99)) for j in range(r.k + 1))
        assert math.isclose(r.p, exact, rel_tol=1e-6)


def test_few_labels_certify_nothing(spark):
    rows, labels = corpus()
    documents = spark.createDataFrame(rows[:90], "doc_id long, text string, lang string")
    got = quality.good_documents(documents, spark.createDataFrame(labels[:90], "doc_id long, quality int"))
    assert got.count() == 90 and got.columns == documents.columns
    assert quality.good_documents(documents.limit(0), spark.createDataFrame([], "doc_id long, quality int")).count() == 0


def test_rules_for_strata_with_few_labels(spark):
    rng = random.Random(5)  # made-up documents; a fifth of each language is full of symbols
    rows, labels = [], []
    for i in range(1500):
        bad = i % 5 == 0
        words = [rng.choice("abcdefghij") * rng.randrange(2, 9) + ("###" if bad else "") for _ in range(30)]
        rows.append((i, " ".join(words), ["en", "de", "fr", "es"][i // 5 % 4]))
        labels.append((i, int(not bad)))
    got = quality.judged(spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(0, 1500, 5))
