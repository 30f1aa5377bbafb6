"""Patterns against plain regular expressions, and what the field adds on texts it has not seen.

All addresses and numbers are made up for the tests.
"""

import random
import re

import pyarrow as pa

from tallystream.llm import personal_data as P


def plain_spans(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m.group())
        doubled = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
        out += [(m.start(), 2, m.end())] if 12 <= len(digits) <= 19 and doubled % 10 == 0 else []
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return sorted(out)


def test_patterns_match_plain_expressions():
    draw = random.Random(2)
    for _ in range(20000):
        text = "".join(draw.choice(draw.choice(["ab.@", "0123456789. -", "+1(5) 5-5.", "é_%x\n"])) for _ in range(draw.randrange(40)))
        assert P.pattern_spans(text) == plain_spans(text), text
    for text in ("a" * 300000, "a" * 300000 + "@", "1" * 300000, "@" * 50000, "+1" * 50000):  # in linear time
        P.pattern_spans(text)


def number(draw, n):
    return "".join(draw.choice("23456789") for _ in range(n))


def made_up_texts(draw, n, repeat):
    """Prose with phone numbers, some repeated without the plus; also order numbers and versions."""
    texts, hidden = [], []
    for _ in range(n):
        prose = lambda: " ".join(draw.choice(["the", "über", "call", "or", "paid", "see"]) for _ in range(draw.randrange(3, 9)))
        a, b, c = number(draw, 3), number(draw, 3), number(draw, 4)
        text, again = f"{prose()} +1 ({a}) {b}-{c} {prose()} version {draw.randrange(9)}.{draw.randrange(9)} order {number(draw, 6)} {prose()} ", f"({a}) {b}-{c}"
        hidden.append((len(text), len(text) + len(again)) if repeat else None)
        texts.append(text + (again if repeat else "") + " " + prose())
    return texts, hidden


def test_field_adds_repeated_numbers_and_leaves_others(spark):
    draw = random.Random(4)
    seen, _ = made_up_texts(draw, 400, repeat=False)
    model = P.fitted(spark.createDataFrame([(t,) for t in seen], "text string"))
    texts, hidden = made_up_texts(draw, 300, repeat=True)
    found = P._all_spans(P.Graph(pa.array(texts)), model, 0.95)
    added = [[(s, e) for s, kind, e, sure in found[i] if not sure and kind == 3] for i in range(len(texts))]
    assert sum(h in a for h, a in zip(hidden, added)) >= 0.9 * len(texts)
    assert sum(len(a) for a in added) <= 1.05 * len(texts)
    clean, _ = made_up_texts(draw, 300, repeat=False)
    extra = [s for spans in P._all_spans(P.Graph(pa.array(clean)), model, 0.95).values() for s in spans if not s[3]]
    assert len(extra) <= 3


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (None, "é mail a.b@c.de, x", "x"), (3, "same 10.0.0.1", None), (3, "same 10.0.0.1", None), (4, "w 7 " * 100000 + "+44 20 7946 0958", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((r.doc_id or 0, [(s.kind, s.start, s.end) for s in r.spans if s.by_pattern]) for r in P.personal_data(docs).collect())
    assert got == [(0, [("email", 7, 15)]), (1, []), (2, []), (3, [("ip", 5, 13)]), (3, [("ip", 5, 13)]), (4, [("phone", 400000, 400016)])]
    assert P.personal_data(docs.limit(0)).count() == 0


def test_corpus_counts_and_digests(spark, tiny_dir):
    import hashlib

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_dir}/documents.parquet").collect()}
    got = P.corpus_personal_data(spark, tiny_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        base = plain_spans(texts[r.doc_id])
        names = [f"{P.KINDS[k]}:{a}:{b}" for a, k, b in base]
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in base) for i in range(4)]
        assert set(names) <= set(filter(None, r.spans.split(",")))
