"""Scoring texts with an n-gram model learnt from the corpus itself.

The model is a weighted backoff automaton.  Its states are contexts of up to two tokens.
An arc leads from a state over a token to the next state and carries the token's
log-probability; where a state has no arc for a token, its failure arc leads to the
shorter context at a cost.  One pass from left to right scores a text.

Every n-gram of the training texts has its arc, however rare it is, so the automaton grows
with the corpus and no task holds all of it.  Texts are dealt into chunks.  A chunk asks for
the counts of its n-grams, which are added up over all chunks in ranges of their keys, and
gets back the counts that make up its own part of the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.llm.storage import stored
from tallystream.llm.words import Words, blocks, scan_words, stretch_keys

ORDER = 3
#: Weight of the shorter context's probability, in tokens, in contexts of one and two tokens.
PRIOR = 10.0, 5.0

#: Keys of the token that ends a text, and of the context before its first token.
END, START = np.uint64(1), np.uint64(2)
#: Bytes of text in a chunk, and for each range of keys.
CHUNK_BYTES, RANGE_BYTES = 3 << 20, 8 << 20
#: Bits of an n-gram's key; the lowest tells whether it is a token.
KEY_BITS = 54
#: Whether Spark removes an execution's shuffle files when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all texts' tokens, each a start, the text's words and its end; and where texts begin."""
    texts = len(words.first) - 1
    key = np.insert(words.key, np.repeat(words.first, 2)[1:-1], np.tile([START, END], texts))
    return key, words.first + 2 * np.arange(texts + 1)


def ngrams(key: np.ndarray, first: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys of the n-grams of each length within texts, and the index of each one's last token."""
    place = np.arange(len(key)) - np.repeat(first[:-1], np.diff(first))
    keys, last = [], []
    for n in range(1, ORDER + 1):
        at = np.flatnonzero(place >= n - 1)
        gram = stretch_keys(key, at - n + 1, at + 1) >> np.uint64(64 - KEY_BITS)
        keys.append(gram & ~np.uint64(1) | (np.uint64(n == 1) * (key[at] != START)).astype(np.uint64))
        last.append(at)
    return keys, last


def packed(values: np.ndarray) -> bytes:
    """Unsigned values, compressed byte by byte of their width; the number of both comes first."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return np.array([width, len(values)], "<u4").tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    width, size = np.frombuffer(data, "<u4", 2).tolist()
    wide = np.zeros((size, 8), np.uint8)
    wide[:, :width] = np.frombuffer(pa.decompress(data[8:], width * size, "zstd"), np.uint8).reshape(width, size).T
    return wide.view("<u8")[:, 0]


def probabilities(counts: list[np.ndarray], first: np.ndarray, base: np.ndarray) -> np.ndarray:
    """The weight of every token's path through the automaton: its probability after two others.

    ``counts`` has for each length the count of the n-gram that ends at a token, ``base`` the
    probability of the token alone.  An n-gram with a count has an arc; without one only the
    failure arc's cost is left, the prior's share in its context, times the path from there.
    """
    place = np.arange(len(base)) - np.repeat(first[:-1], np.diff(first))
    chance = base
    for n, prior in enumerate(PRIOR, 1):
        context = np.roll(counts[n - 1], 1)
        chance = np.where(place >= n, (counts[n] + prior * chance) / (context + prior), chance)
    return chance


def scored(documents: DataFrame) -> DataFrame:
    """Scores the whole text of every row of ``documents`` (doc_id, text).

    The model learns from rows whose ``crc32(doc_id)`` is not a multiple of ten; the others,
    with those that have no doc_id, are held out.  A null text has only its end.  Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability by smoothed token counts alone), score (by the model) and fair_score, for
    which a training text's own pairs and triples don't count, so that it compares with those of
    held-out texts.  Without training rows all scores are those of unseen tokens.
    """
    out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for block in blocks(batches, size=CHUNK_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), chunk)), pa.array(np.arange(len(block))), *block.columns], ["chunk", "at", *block.schema.names])
            chunk += 1

    texts = stored(documents.select("doc_id", out.alias("held_out"), "text").mapInArrow(deal, f"chunk long, at long, doc_id {id_type}, held_out boolean, text string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = (size // RANGE_BYTES).bit_length()
    shift = np.uint64(KEY_BITS - bits)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The n-grams of each part of a chunk that is read at once, and their training counts."""
        for batch in batches:
            chunk = batch.column("chunk").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(chunk)]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                key, first = tokens(scan_words(part.column("text"), lower=True))
                keys, last = ngrams(key, first)
                learnt = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(first))
                found, which = np.unique(np.concatenate(keys), return_inverse=True)
                n = np.bincount(which, learnt[np.concatenate(last)], len(found)).astype(np.uint64)
                ranges = (found >> shift).astype(np.int64)
                begin = np.flatnonzero(np.diff(ranges, prepend=-1))
                rows = [(int(ranges[a]), packed(np.diff(found[a:b], prepend=found[a] >> shift << shift)), packed(n[a:b])) for a, b in zip(begin, [*begin[1:], len(found)])]
                same = lambda name: pa.array([part.column(name)[0].as_py()] * len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays([same("chunk"), same("at"), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary())))], ["chunk", "at", "range", "keys", "n"])

    def add(asked: pa.Table) -> pa.Table:
        """Counts over all chunks for each request in a range of keys, and sums over its tokens."""
        low = np.uint64(asked["range"][0].as_py()) << shift
        keys = [np.cumsum(unpacked(k.as_py())) + low for k in asked["keys"]]
        found, which = np.unique(np.concatenate(keys), return_inverse=True)
        n = np.bincount(which, np.concatenate([unpacked(k.as_py()) for k in asked["n"]]), len(found)).astype(np.uint64)
        ends = np.cumsum([len(k) for k in keys])
        token = n[found & np.uint64(1) == 1]
        once = lambda x: pa.array([int(x)] + [0] * (len(keys) - 1), pa.int64())
        answers = pa.array([packed(n[w]) for w in np.split(which, ends[:-1])], pa.binary())
        return pa.table([asked["chunk"], asked["at"], asked["range"], answers, once(token.sum()), once((token > 0).sum())], ["chunk", "at", "range", "n", "tokens", "distinct"])

    asked = texts.mapInArrow(ask, "chunk long, at long, range long, keys binary, n binary")
    conf = documents.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")  # the requests are the largest data here, and nothing reads them again
    try:
        counts = stored(asked.groupBy("range").applyInArrow(add, "chunk long, at long, range long, n binary, tokens long, distinct long"))
    finally:
        conf.set(CLEAN_UP, before)
    total, distinct = (x or 0 for x in counts.agg(F.sum("tokens"), F.sum("distinct")).first())

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = rows.sort_by("at").combine_chunks()
        answers = answers.sort_by([("at", "ascending"), ("range", "ascending")])
        begins, parts = np.unique(answers["at"].to_numpy(), return_index=True)
        result = []
        for begin, end, a, b in zip(begins, [*begins[1:], len(rows)], parts, [*parts[1:], len(answers)]):
            part = rows.slice(begin, end - begin).combine_chunks()
            key, first = tokens(scan_words(part["text"].combine_chunks(), lower=True))
            text = np.repeat(np.arange(len(part)), np.diff(first))
            held_out = part["held_out"].to_numpy()
            keys, last = ngrams(key, first)
            found, which = np.unique(np.concatenate(keys), return_inverse=True)
            n = np.concatenate([unpacked(x.as_py()) for x in answers["n"][a:b]]).astype(np.float64)[which]
            _, own, times = np.unique(text[np.concatenate(last)] * len(found) + which, return_inverse=True, return_counts=True)
            others = n - np.where(held_out[text[np.concatenate(last)]], 0, times[own])
            alone = n[: len(key)]
            base = (alone + 0.1) / (total + 0.1 * (distinct + 1))
            use = key != START
            sums = lambda x: np.bincount(text[use], x[use], len(part))

            def along(counts: np.ndarray) -> np.ndarray:
                """Each text's log10 probability by these counts of its n-grams."""
                by_length = [np.zeros(len(key)) for _ in last]
                for x, at, out in zip(np.split(counts, np.cumsum([len(k) for k in keys])[:-1]), last, by_length):
                    out[at] = x
                return sums(np.log10(probabilities(by_length, first, base)))

            columns = [np.diff(first) - 1, sums(alone > 0).astype(np.int64), np.full(len(part), total), sums(np.log10(base)), along(n), along(others)]
            result.append(pa.table([part["doc_id"], part["held_out"], *map(pa.array, columns)], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "fair_score"]))
        return pa.concat_tables(result)

    schema = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, fair_score double"
    return texts.groupBy("chunk").cogroup(counts.select("chunk", "at", "range", "n").groupBy("chunk")).applyInArrow(score, schema)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents in ``data_dir`` under a model of nine tenths of them."""
    return scored(spark.read.parquet(f"{data_dir}/documents.parquet"))
