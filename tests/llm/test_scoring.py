"""Language-model scores against plain counts, and on held-out texts."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tallystream.llm import scoring


def tokenised(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def test_base_scores_and_held_out_gain(spark):
    rng = random.Random(4)  # made-up texts in which each word suggests the next
    follow = {w: rng.sample("abcdefghijklmnop", 3) for w in "abcdefghijklmnop"}
    rows = []
    for i in range(400):
        words = [rng.choice("abcdefgh")]
        for _ in range(rng.randrange(40)):
            words.append(rng.choice(follow[words[-1]]))
        rows.append((i, " ".join(words + [f"Rare{i % 300}"])))
    rows += [(900, None), (901, ""), (902, " É é "), rows[3], (None, "a b"), (903, "a b c " * 9000)]
    got = scoring.scored(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    out = lambda d: zlib.crc32(str("" if d is None else d).encode()) % 10 == 0
    counts = Counter(t for d, text in rows if not out(d) for t in tokenised(text))
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for d, text in rows:
        t = tokenised(text)
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in t)
        want.append((d, out(d), len(t), sum(counts[x] > 0 for x in t), total, round(base, 5)))
    assert sorted([(*r[:5], round(r.base_score, 5)) for r in got], key=str) == sorted(want, key=str)
    held = [r for r in got if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_probabilities_of_a_context_sum_to_one():
    rng = random.Random(1)
    texts = [["<", *(rng.choice("aabcd") for _ in range(60)), ">"] for _ in range(30)]
    counts = Counter(tuple(t[i : i + n]) for t in texts for n in (1, 2, 3) for i in range(len(t) - n + 1))
    total = sum(map(len, texts)) - len(texts)
    for context in itertools.chain(["<"], *(itertools.product("<", *["abcd"] * n) for n in (1, 2, 3))):
        chances = []
        for token in "abcd>":
            text = [*context, token]
            by_length = [np.array([counts[tuple(text[i - n : i + 1])] if i >= n else 0 for i in range(len(text))], float) for n in range(3)]
            chances.append(scoring.probabilities(by_length, np.array([0, len(text)]), by_length[0] / total)[-1])
        assert math.isclose(sum(chances), 1, rel_tol=1e-6)


def test_rare_pairs_and_triples_count_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(scoring, "RANGE_BYTES", 1 << 18)
    rng = random.Random(3)  # made-up texts: a few known phrases in much filler
    rows = [(i, "x " * 100_000) for i in range(20)]
    rows += [(100 + i, " ".join(rng.choice(["one two three", "two four", "five one two"]) for _ in range(3))) for i in range(40)] + [(None, "one two three")]
    got = {r.doc_id: r for r in scoring.scored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    grams = lambda text: Counter(tuple(t[i : i + n]) for t in [["<", *tokenised(text)]] for n in (1, 2, 3) for i in range(len(t) - n + 1))
    model = sum((grams(text) for d, text in rows if not got[d].held_out), Counter())
    total, distinct = got[None].train_tokens, sum(len(g) == 1 for g in model) - 1
    for d, text in rows[20:]:
        t = ["<", *tokenised(text)]
        for c, have in ((model, got[d].score), (model if got[d].held_out else model - grams(text), got[d].fair_score)):
            score = 0
            for i in range(1, len(t)):
                p = (model[(t[i],)] + 0.1) / (total + 0.1 * (distinct + 1))
                p = (c[(t[i - 1], t[i])] + 10 * p) / (c[(t[i - 1],)] + 10)
                if i > 1:
                    p = (c[tuple(t[i - 2 : i + 1])] + 5 * p) / (c[tuple(t[i - 2 : i])] + 5)
                score += math.log10(p)
            assert math.isclose(have, score, rel_tol=1e-9)
    assert got[None].score > 0.5 * got[None].base_score


@pytest.mark.parametrize("rows", [[], [(0, "x")]])
def test_no_training_rows(spark, rows):
    assert scoring.scored(spark.createDataFrame(rows, "doc_id long, text string")).count() == len(rows)
