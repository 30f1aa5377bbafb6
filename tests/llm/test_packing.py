"""Packing: least padding by trying all bounds, whole texts and full batches."""

import itertools
import random
from collections import defaultdict

import numpy as np

from tallystream.llm.packing import best_bounds, packed


def test_bounds_have_the_least_padding():
    rng = random.Random(3)
    for _ in range(60):
        counts = np.array([0] + [rng.choice([0, 1, 5, 90]) for _ in range(9)])
        used = np.flatnonzero(counts).tolist()
        k = rng.randrange(1, 5)
        padding = lambda bounds: sum(n * (min(b for b in bounds if b >= i) - i) for i, n in enumerate(counts.tolist()) if n)
        got = best_bounds(counts, k)
        assert len(got) <= k and (not used or padding(got) == min(padding(b) for b in itertools.combinations(used, min(k, len(used))) if b[-1] == used[-1]))


def test_pieces_give_texts_back_and_batches_fit(spark):
    rng = random.Random(7)
    texts = ["  " + rng.choice([" ", "\n"]).join("é" * rng.randrange(1, 4) for _ in range(rng.randrange(60))) + "\n" for _ in range(300)]
    texts += [" ".join(["w"] * n) for n in (19, 20, 21, 40, 9000)] + ["", None]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = packed(spark.createDataFrame(rows + [(None, "a b", None)], "doc_id long, text string, batch string"), 20, 4, 100).collect()
    pieces, batches = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append((r.piece, r.text, r.n_tokens))
        batches[r.padded_tokens, r.shard, r.batch].append(r.n_tokens)
    for i, text in enumerate(texts):
        assert "".join(t for _, t, _ in sorted(pieces[i])) == (text or "")
        assert sum(n for *_, n in pieces[i]) == len((text or "").split()) + 1
    assert [n for *_, n in pieces[None]] == [3]
    for (padded, *_), sizes in batches.items():
        assert max(sizes) <= padded <= 20 and len(sizes) * padded <= 100
    assert len({p for p, *_ in batches}) == 4
    assert packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0
