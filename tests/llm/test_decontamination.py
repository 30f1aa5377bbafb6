"""Benchmark passages planted in made-up documents."""

import random

import numpy as np

from tallystream.llm.decontamination import benchmark_passages, common_subsequence, without_benchmark_passages


def test_planted_passages_are_found_and_others_are_not(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else "".join(rng.choice("abcdefgh") for _ in range(5))
    fresh = lambda n: [word() for _ in range(n)]
    items = [(i, fresh(rng.randrange(12, 150))) for i in range(300)]
    rows, want = [], set()
    for d in range(400):
        words = fresh(rng.randrange(300))
        if d % 4 == 0:
            item, planted = items[rng.randrange(300)]
            planted = [w for i, w in enumerate(planted) if d % 8 or i % 12 != 5]  # a paraphrase leaves words out
            at = rng.randrange(len(words) + 1)
            words[at:at] = planted
            want.add((d, item))
        rows.append((d, " ".join(words), "x"))
    rows += [(900, None, None), (901, "", None), (902, " ".join(fresh(20_000) + items[3][1]), None), (None, " ".join(items[5][1]), None)]
    want |= {(902, 3), (None, 5)}
    documents = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(999, None), (998, " ")], "item_id long, text string")
    got = benchmark_passages(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert len(got) == len(want) + 1  # one row is there twice
    clean = without_benchmark_passages(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == len(rows) - len(want)
    assert without_benchmark_passages(documents, benchmark.limit(0)).count() == len(rows) + 1
    assert benchmark_passages(documents.limit(0), benchmark).count() == 0


def test_capitals_with_accents(spark):
    passage = "élève créé où été forêt âgée thé après à l'école. Réponse: déjà là"  # made up
    documents = spark.createDataFrame([(1, passage.upper()), (2, passage), (3, "rien")], "doc_id long, text string")
    for benchmark in (spark.createDataFrame([(7, passage)], "item_id long, text string"), spark.createDataFrame([(7, passage.upper(), "DÉJÀ LÀ")], "item_id long, text string, answer string")):
        assert {(r.doc_id, r.share, r.answered) for r in benchmark_passages(documents, benchmark).collect()} == {(1, 1.0, True), (2, 1.0, True)}


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(np.array(a), np.array(b)) == table[-1, -1]
