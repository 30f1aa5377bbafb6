"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in full.  A skip-chain conditional random field adds the same data
in other forms, such as a phone number repeated without its plus sign.  Its nodes are the words
with a digit or an ``@``; any other word can't be part of such data.  Neighbouring words share
one potential, and words with the same digits or letters, however far apart in the text, another.
Messages go round these loops until the labels of a text agree.

The field learns from what the patterns find in a sample.  Plus signs are hidden from it, and the
forms of some words too, so that it has to rely on their neighbours.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallystream.llm.words import blocks, scan_words

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start long, end long, by_pattern boolean>>"

#: Texts that the field learns from, and words of each of them at most.
SAMPLE_TEXTS, TEXT_WORDS = 10_000, 100

_SLOTS = 1 << 12
_DIGITS = re.compile("[0-9]")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EDGE = re.compile(r"^[^\w+(]+|[^\w)]+$")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of what the patterns match, kind by kind from the left, without overlaps."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL_END.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        # No address before the next @ can begin further left.
        done = domain.end() if domain else at + 1
        if domain:
            spans.append((start, 0, done))
        at = text.find("@", at + 1)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


class Graph:
    """The words of some texts that may be personal data, with links between them."""

    def __init__(self, texts: pa.Array):
        words = scan_words(texts)
        marked = np.zeros(256, np.int64)
        marked[list(b"0123456789@")] = 1
        marks = np.r_[0, np.cumsum(marked[words.data])]
        # Positions count code points, not bytes.
        points = np.r_[0, np.cumsum((words.data & 0xC0) != 0x80)]
        at = np.flatnonzero(marks[words.end] > marks[words.start])
        self.text = words.text[at]
        offset = points[words.text_start[self.text]]
        self.start, self.end = points[words.start[at]] - offset, points[words.end[at]] - offset
        body = words.data.tobytes()
        spell = lambda i: body[words.start[i] : min(words.end[i], words.start[i] + 200)].decode("utf-8", "ignore")
        self.word = [spell(i) for i in at.tolist()]
        last = len(words.key) - 1
        around = [(spell(max(i - 1, 0)), spell(min(i + 1, last))) for i in at.tolist()]
        self.spans: dict[int, list] = {t: pattern_spans(texts[t].as_py()) for t in np.unique(self.text).tolist()}
        self.label = np.zeros(len(at), np.int64)
        first = np.searchsorted(self.text, np.arange(len(texts) + 1))
        for t, spans in self.spans.items():
            a, b = first[t], first[t + 1]
            for start, kind, end in spans:
                self.label[a + np.searchsorted(self.end[a:b], start, "right") : a + np.searchsorted(self.start[a:b], end)] = kind + 1

        # Links 0 and 1 lead to the words right before and after, 2 and 3 to the last and next alike.
        self.links = np.full((len(at), 4), -1)
        near = np.flatnonzero((np.diff(at) == 1) & (np.diff(self.text) == 0))
        self.links[near + 1, 0], self.links[near, 1] = near, near + 1
        seen: dict = {}
        for i, (t, word) in enumerate(zip(self.text.tolist(), self.word)):
            form = re.sub(r"\W", "", word.lower()) if "@" in word else re.sub("[^0-9]", "", word)
            if len(form) > 3:
                if (before := seen.get((t, form))) is not None:
                    self.links[i, 2], self.links[before, 3] = before, i
                seen[t, form] = i
        self.features = self._features(around)

    def _features(self, around: list) -> np.ndarray:
        """Numbers of the features of each word: its form, its run's digits, and the words around."""
        digits = np.array([len(_DIGITS.findall(w)) for w in self.word], np.int64)
        run = np.cumsum(self.links[:, 0] < 0)
        # A whole card number counts alone, whatever stands beside it.
        total = np.where(digits < 12, np.bincount(run, digits, minlength=1)[run], digits).astype(int).tolist()
        out = []
        for word, (before, after), n in zip(self.word, around, total):
            bare = _EDGE.sub("", word).lstrip("+")
            plain = re.sub("[^0-9]", "", bare)
            valid = luhn(plain) if 12 <= len(plain) <= 19 else all(int(x) < 256 for x in re.findall("[0-9]{1,9}", bare))
            form = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]", "9", bare))[:40]
            names = (f"form {form} {valid}", f"kind {re.sub('9+', '9', form)} {valid}", f"run {min(n, 20)}", f"before {before.lower()}", f"after {after.lower()}")
            out.append([zlib.crc32(x.encode()) % _SLOTS for x in names])
        return np.array(out, np.int64).reshape(-1, 5)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def learn(features: np.ndarray, links: np.ndarray, label: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights of features and links that make each label likely, given those it is linked with."""
    kinds = len(KINDS) + 1
    hidden = np.random.default_rng(0).random(len(label)) < 0.3
    shown = np.where(hidden[:, None] & (np.arange(features.shape[1]) < 2), _SLOTS, features)
    truth, other = np.eye(kinds)[label], np.where(links < 0, kinds, label[links])
    # The last row stands for hidden forms and missing links and stays zero.
    params = [np.zeros((_SLOTS + 1, kinds)), np.zeros((4, kinds + 1, kinds))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, steps + 1):
        score = params[0][shown].sum(1) + sum(params[1][s][other[:, s]] for s in range(4))
        error = (_softmax(score) - truth) / len(label)
        slopes = [np.zeros_like(p) for p in params]
        for k in range(kinds):
            slopes[0][:, k] = np.bincount(shown.ravel(), np.repeat(error[:, k], shown.shape[1]), _SLOTS + 1)
            for s in range(4):
                slopes[1][s, :, k] = np.bincount(other[:, s], error[:, k], kinds + 1)
        # A link weighs the same from both of its ends.
        pairs = slopes[1][:, :kinds]
        pairs[:] = pairs + pairs[[1, 0, 3, 2]].transpose(0, 2, 1)
        for p, slope, (mean, square) in zip(params, slopes, moments):
            slope += 1e-5 * p
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            p -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        params[0][-1] = params[1][:, -1] = 0
    return params[0], params[1][:, :kinds]


def marginals(graph: Graph, model: tuple[np.ndarray, np.ndarray], rounds: int = 30) -> np.ndarray:
    """Chances of each word's labels, by loopy message passing; what patterns found stays as it is."""
    weights, pairs = model
    own = weights[graph.features].sum(1)
    own[graph.label > 0] = -50
    own[graph.label > 0, graph.label[graph.label > 0]] = 0
    factor = np.exp(pairs - pairs.max((1, 2), keepdims=True))
    inbox = np.zeros((len(own), 4, own.shape[1]))  # log messages from each link
    for _ in range(rounds):
        belief, before = own + inbox.sum(1), inbox.copy()
        for s, back in enumerate((1, 0, 3, 2)):
            to = np.flatnonzero(graph.links[:, s] >= 0)
            source = graph.links[to, s]
            message = _softmax(belief[source] - before[source, back]) @ factor[s]
            inbox[to, s] = 0.5 * before[to, s] + 0.5 * np.log(message / message.sum(1, keepdims=True) + 1e-30)
        if np.abs(inbox - before).max(initial=0) < 1e-3:
            break
    return _softmax(own + inbox.sum(1))


def _all_spans(graph: Graph, model, threshold: float) -> dict[int, list]:
    """Per text the spans of the patterns, and runs of words that the field labels alike."""
    found = {t: [(start, kind, end, True) for start, kind, end in spans] for t, spans in graph.spans.items()}
    if model is not None and len(graph.word):
        chance = marginals(graph, model)
        label = np.where((chance.max(1) >= threshold) & (graph.label == 0), chance.argmax(1), 0)
        for i in np.flatnonzero(label).tolist():
            before = graph.links[i, 0]
            spans, word = found[graph.text[i]], graph.word[i]
            end = int(graph.end[i]) - (len(word) - len(re.sub(r"[^\w)]+$", "", word)) if graph.end[i] - graph.start[i] == len(word) else 0)
            if before >= 0 and label[before] == label[i]:
                start, kind, _, _ = spans.pop()
            else:
                start, kind = int(graph.start[i]) + len(word) - len(re.sub(r"^[^\w+(]+", "", word)), int(label[i]) - 1
            spans.append((start, kind, end, False))
    return {t: sorted(spans) for t, spans in found.items()}


def fitted(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS):
    """A field learnt from about ``sample_texts`` rows of ``docs`` (text, and what tells rows apart); None without any data.

    Of each text in the sample its first ``TEXT_WORDS`` words with a digit or ``@`` count, which bounds
    what the driver gets.
    """

    def graphs(batches):
        for block in blocks(batches):
            graph = Graph(block.column("text"))
            first = np.searchsorted(graph.text, graph.text)
            kept = np.flatnonzero(np.arange(len(first)) - first < TEXT_WORDS)
            if len(kept):
                # Links are numbered within a row, so each block is one row.
                number = np.full(len(first) + 1, -1)
                number[kept] = np.arange(len(kept))
                parts = graph.features[kept], number[graph.links[kept]], graph.label[kept]
                yield pa.RecordBatch.from_arrays([pa.array([len(kept)]), *(pa.array([np.ascontiguousarray(x, np.int64).tobytes()]) for x in parts)], names=["n", "features", "links", "label"])

    share = min(1.0, sample_texts / max(docs.count(), 1))
    sample = docs.where(F.pmod(F.xxhash64(*docs.columns), F.lit(1 << 30)) < int(share * (1 << 30))).where(F.col("text").rlike("[0-9@]"))
    parts, size = [], 0
    for row in sample.select("text").mapInArrow(graphs, "n long, features binary, links binary, label binary").toArrow().to_pylist():
        features, links, label = (np.frombuffer(row[x], np.int64).reshape(row["n"], -1) for x in ("features", "links", "label"))
        parts.append((features, np.where(links < 0, -1, links + size), label[:, 0]))
        size += row["n"]
    return learn(*map(np.concatenate, zip(*parts))) if parts else None


def personal_data(docs: DataFrame, key: str = "doc_id", threshold: float = 0.95, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """The personal data in every text of ``docs``: the key, and spans by start and kind.

    Positions count code points, ends are exclusive; ``by_pattern`` is false for what the field
    added with at least ``threshold`` certainty.  Null and empty texts have no spans; repeated rows
    and null keys give a row each; other columns are ignored.
    """
    texts = docs.select(key, F.coalesce("text", F.lit("")).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(fitted(texts, sample_texts))

    def scan(batches):
        for block in blocks(batches):
            graph = Graph(block.column("text"))
            found = _all_spans(graph, model.value, threshold)
            rows = [[{"kind": KINDS[kind], "start": start, "end": end, "by_pattern": sure} for start, kind, end, sure in found.get(t, ())] for t in range(block.num_rows)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([block.column(key), pa.array(rows, kind)], names=[key, "spans"])

    return texts.mapInArrow(scan, f"`{key}` {docs.schema[key].dataType.simpleString()}, spans {SPANS}")


def corpus_personal_data(spark, data_dir: str) -> DataFrame:
    """Personal data in the documents: counts and a digest of what patterns found, and all spans as text."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    sure = F.filter("spans", lambda s: s["by_pattern"])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda kind: F.filter(sure, lambda s: s["kind"] == kind)
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(text(sure), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
