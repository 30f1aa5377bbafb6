"""Near copies against a comparison of all pairs of shingle sets."""

import random
import re

import pytest

from tallystream.llm.components import components
from tallystream.llm.near_copies import near_copies, without_near_copies


def grouped(rows, size):
    """n_shingles, component_id and kept of each row, by comparing all pairs."""
    sets = []
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set())
    least = [doc for doc, _ in rows]
    changed = True
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and None not in (least[i], least[j]) and 100 * len(a & b) >= 80 * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            low = min(least[i], least[j])
            changed |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    return [(doc, len(s), c, doc == c) for (doc, _), s, c in zip(rows, sets, least)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: chains of ever more edited copies, exact copies, short and odd rows."""
    rng = random.Random(3)
    texts = ["the cat sat", "The CAT  sat", "the", "the", "", None, " ", "a b c d e f", "a b c d e", "Écoute bien", "écoute bien"]
    for _ in range(8):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(9)) for _ in range(rng.choice([6, 20, 80, 9000]))]
        for _ in range(12):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1 + len(words) // 12)):
                words[rng.randrange(len(words))] = "new" + str(rng.randrange(99))
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [*zip(ids, texts), (ids[0], texts[0]), (None, texts[0])]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_comparison_of_all_pairs(spark, rows, size):
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), size)
    want = grouped(rows, size)
    assert sorted(map(tuple, got.drop("row").collect()), key=str) == sorted([(d, n, c, True if d is None else k) for d, n, c, k in want], key=str)
    assert len({c for _, _, c, _ in want}) < len(rows) - 30


def test_one_document_of_each_group_stays(spark, rows):
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    left = without_near_copies(documents)
    want = [d for d, _, _, kept in grouped(rows, 5) if kept or d is None]
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted(want, key=str)
    assert left.columns == documents.columns
    assert without_near_copies(documents.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 200), (200, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}, 3: 3, 200: 3}
