"""Collocations against a brute-force count over made-up texts, and tries against dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallystream.llm import phrases
from tallystream.llm.tries import double_array, trie_nodes

DOCS = "lang string, text string, phrase string, n int"


def brute_force(rows, min_count, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            inside = [b for q, b in found.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 50 * a for b in inside):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_same_ranking_as_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    words = ["a", "B", "b", "ü", "Ü", "the", "cat", "x\xa0y", "😀"]
    rows = [(draw.choice(["en", "de", None, "und"]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", ";"]) for _ in range(draw.randrange(60))), "x", 1) for _ in range(150)]
    rows += [("en", None, None, None), ("en", "", None, None), ("fr", "once only", None, None), ("es", "uno dos tres cuatro " * 4000, None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    for longest, top in ((3, 30), (4, 1000)):
        got = sorted(tuple(r) for r in phrases.collocations(docs, max_words=longest, top=top).collect())
        assert got == brute_force(rows, 10, longest, top)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 40)  # several tries, one after the other
    assert sorted(tuple(r) for r in phrases.collocations(docs, max_words=4, top=1000).collect()) == got
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_texts_are_scanned_once_for_many_tries(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 1)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    texts = spark.createDataFrame([("en", "a b c d e f g h a b c. a b")] * 7, "lang string, text string").mapInArrow(counted, "lang string, text string")
    key = {w: int(k).to_bytes(8, "little") for w, k in zip("abcdefgh", phrases.scan_words(pa.array(["a b c d e f g h"]), lower=True).key)}
    wanted = {"ab": 21, "abc": 14, "bc": 14, "cdef": 7, "h": 7, "a": 21, "ca": 0, "ha": 7, "fgh": 7}
    asked = spark.createDataFrame([("en", b"".join(key[w] for w in p)) for p in wanted] + [("de", key["a"])], "lang string, phrase binary")
    got = {(r.lang, bytes(r.phrase)): r.f for r in phrases.phrase_counts(texts, asked).collect()}
    assert got == {("en", b"".join(key[w] for w in p)): f for p, f in wanted.items() if f}
    assert read.value == 7


def test_long_texts_reach_python_in_small_batches(spark):
    large = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            large.add(int(batch.nbytes > 8 << 20))
            yield batch

    texts = spark.range(0, 600, 1, 1).select(F.lit("en").alias("lang"), F.concat(F.lit("two words "), F.repeat(F.lit("x"), 30_000)).alias("text"))
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    found = phrases.collocations(texts.mapInArrow(watched, texts.schema)).collect()
    assert [(r.phrase[:9], r.a, r.n) for r in found] == [("two words", 600, 1800)]
    assert large.value == 0 and spark.conf.get(name, None) == before


def test_trie_holds_exactly_its_sequences():
    draw = np.random.default_rng(1)
    length = draw.integers(1, 5, 3000)
    symbols = np.minimum(draw.zipf(1.5, (3000, 4)), 400)
    symbols[np.arange(4) >= length[:, None]] = 0
    start = draw.integers(0, 3, 3000)
    node, parent, symbol = trie_nodes(start, symbols, length, 3)
    slot, base = double_array(parent, symbol, 3)
    assert len(np.unique(slot)) == len(slot) and (base >= 0).all()
    assert (slot[3:] == base[parent[3:]] + symbol[3:]).all()
    whole = {(s, *row[:n]) for s, row, n in zip(start.tolist(), symbols.tolist(), length)}
    assert len(np.unique(node)) == len(whole)
