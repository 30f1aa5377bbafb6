"""Repeated passages against a comparison of all windows."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallystream.llm import recompression, suffixes
from tallystream.llm.words import scan_words

SCHEMA = "doc_id long, text string, n_chars int, starts string"


def removed_words(rows, window):
    """The words that each row loses, by comparing every window with every other."""
    first = {}
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    for (doc, _), words in zip(rows, split):
        for i in range(len(words) - window + 1):
            if doc is not None:
                first[tuple(words[i : i + window])] = min(doc, first.get(tuple(words[i : i + window]), doc))
    result = []
    for (doc, _), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i : i + window])] < doc:
                gone.update(range(i, i + window))
        result.append((words, gone))
    return result


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages, runs of one word, copies and odd rows."""
    rng = random.Random(5)
    fresh = lambda n: [rng.choice(["the", "of", "é", "x", *map(str, range(40))]) for _ in range(n)]
    shared = [fresh(n) for n in (11, 12, 13, 20, 60)] + [["go"] * 30, ["a", "b"] * 12]
    texts = []
    for _ in range(60):
        parts = [fresh(rng.randrange(9)) if rng.random() < 0.5 else rng.choice(shared)[rng.randrange(3) :] for _ in range(6)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p))
    texts += [texts[3], texts[3], None, "", " \n ", "one", " " + texts[4] + "\x0b", " ".join(fresh(30_000)) + " " + texts[0]]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return [*zip(ids, texts), (ids[0], texts[0]), (ids[1], texts[2]), (None, texts[1])]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "other") for i, t in rows], SCHEMA)


def test_recompression_equals_comparison_of_all_windows(documents, rows):
    got = recompression.without_repeated_windows(documents, 12).collect()
    want = []
    for (doc, _), (words, gone) in zip(rows, removed_words(rows, 12)):
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc, len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(r[2] for r in want) > 500


def test_suffix_array_equals_comparison_of_all_windows(documents, rows):
    got = suffixes.repeated_passages(documents, 12).collect()
    want = [(doc, len(words), sorted(gone)) for (doc, _), (words, gone) in zip(rows, removed_words(rows, 12)) if gone]
    spans = [(r.doc_id, r.n_words, [i for s in r.spans for i in range(s.first_word, s.first_word + s.n_words)]) for r in got]
    assert sorted(spans) == sorted(want)
    assert all(r.n_removed == sum(s.n_words for s in r.spans) for r in got)


def test_cut_texts_keep_their_other_words_and_columns(documents, rows):
    got = suffixes.without_repeated_passages(documents, 12)
    assert got.columns == documents.columns
    want = []
    for (doc, text), (words, gone) in zip(rows, removed_words(rows, 12)):
        if not words or len(gone) < len(words):
            want.append((doc, [w for i, w in enumerate(words) if i not in gone]))
    left = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in got.collect()]
    assert sorted(left, key=str) == sorted(want, key=str)
    assert all(r.n_chars == len(r.text or "") and r.starts == "other" for r in got.collect())


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffixes.repeated_passages(empty).count() == 0
    assert suffixes.without_repeated_passages(empty).count() == 0
    assert recompression.without_repeated_windows(empty).count() == 0


@pytest.mark.parametrize("landmarks", [suffixes.minimisers, recompression.longest_symbols])
def test_landmarks_depend_on_the_window_alone(landmarks):
    rng = random.Random(1)
    window = [rng.choice("abcdefgh") for _ in range(50)]
    marks = set()
    for before, after in ((0, 0), (1, 0), (0, 3), (30, 30), (200, 1)):
        text = " ".join([*(rng.choice("abcdefgh") for _ in range(before)), *window, *(rng.choice("abcdefgh") for _ in range(after))])
        words = scan_words(pa.array(["x y", text]))
        marks.add(int(landmarks(words, np.array([2 + before]), 50)[0]))
    assert len(marks) == 1
