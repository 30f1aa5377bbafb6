"""Finding benchmark passages in documents by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, with document frequencies counted over the whole
corpus.  A randomised SVD finds the latent space that the passages span: Spark multiplies
the matrix with a random one, passage by passage, and sums the products by term.  Windows
of all documents are projected into that space, and those close to a passage are compared
with it word by word: the longest common subsequence must hold most of the passage, and if
it holds less than nearly all of it, the answer must be there too.

A benchmark is worked through in blocks of a fixed number of passages.  A space has as
many dimensions as a block has passages, and its size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.llm.storage import stored
from tallystream.llm.words import blocks, scan_words

#: Passages compared at once, and dimensions of their latent space.
BLOCK = 256
#: Words of a document window, and from one window's start to the next.
WINDOW, STEP = 64, 16
#: Longest stretch of a passage that is compared; longer passages are cut into several.
PIECE = 48
#: Least cosine in the latent space, and least part of a passage's weight in a window.
COSINE, CONTAINED = 0.4, 0.5
#: Least share of a passage in the common subsequence, with the answer and without.
WITH_ANSWER, ALONE = 0.6, 0.85


@dataclass
class Passages:
    """A block of benchmark pieces and their latent space."""

    items: list  #: item_id of each piece
    words: list[np.ndarray]  #: keys of each piece's words
    answers: list[np.ndarray]  #: keys of the words of its answer
    terms: np.ndarray  #: ordered keys of all words
    weight: np.ndarray = None  #: inverse document frequency of each term
    basis: np.ndarray = None  #: latent vector of each term
    latent: np.ndarray = None  #: latent vector of each piece
    bound: np.ndarray = None  #: most that a term can add to the contained part of a piece


def _answer(text: str) -> str:
    """The last sentence of a passage, which stands for its answer where none is given."""
    parts = [p for p in text.replace("\n", " ").split(". ") if p.strip(" .")]
    return parts[-1] if parts else ""


def _read(rows: list) -> Passages:
    found = Passages([], [], [], None)
    for row in rows:
        words = scan_words(pa.array([row.text, row.answer if row.answer is not None else _answer(row.text)]))
        keys, answer = words.key[: words.first[1]], words.key[words.first[1] :]
        for i in range(0, len(keys), PIECE):
            piece = keys[i : i + PIECE] if i == 0 or len(keys) - i >= PIECE // 2 else keys[-PIECE:]
            found.items.append(row.item_id)
            found.words.append(piece)
            found.answers.append(answer[np.isin(answer, piece)])
    found.terms = np.unique(np.concatenate([*found.words, np.zeros(0, np.uint64)]))
    return found


def _place(terms: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(terms, keys), len(terms) - 1)
    return np.where(terms[at] == keys, at, -1)


def _inverse_frequencies(texts: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Logarithm of all documents over those with a term, from every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(terms), np.int64), 0
        for block in blocks(batches):
            words = scan_words(block.column("text"))
            at = _place(terms, words.key)
            pairs = np.unique(words.text[at >= 0] * len(terms) + at[at >= 0])
            total += np.bincount(pairs % len(terms), minlength=len(terms))
            n += len(block)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(some, -1)), pa.array(np.append(total[some], n))], ["term", "n"])

    found = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(len(terms))
    documents = sum(r.n for r in found if r.term < 0)
    for r in found:
        if r.term >= 0:
            frequency[r.term] = r.n
    return np.log((documents + 1) / (frequency + 0.5))


def _latent_space(spark: SparkSession, block: Passages) -> None:
    """Sets the latent vectors of terms and pieces by a distributed randomised SVD."""
    rank = min(len(block.words), len(block.terms))
    rows = [(_place(block.terms, words).tolist(),) for words in block.words]
    matrix = spark.createDataFrame(rows, "terms array<int>").repartition(spark.sparkContext.defaultParallelism)
    weight = block.weight
    basis = np.random.default_rng(0).standard_normal((len(weight), rank))
    for _ in range(2):
        sent = spark.sparkContext.broadcast(np.linalg.qr(basis * weight[:, None])[0])

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for terms in batch.column("terms").to_pylist():
                    product = weight[terms] @ sent.value[terms]
                    yield pa.record_batch([pa.array(terms, pa.int32()), pa.array([product * weight[t] for t in terms], pa.list_(pa.float64()))], ["term", "part"])

        parts = matrix.mapInArrow(multiply, "term int, part array<double>")
        sums = parts.groupBy("term").agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("sum"))
        basis = np.zeros_like(basis)
        for r in sums.toLocalIterator():
            basis[r.term] = r.sum
    block.basis = np.linalg.qr(basis)[0] * weight[:, None]
    block.latent = np.array([block.basis[terms].sum(axis=0) for (terms,) in rows])
    size = (block.latent**2).sum(axis=1)
    block.bound = np.zeros(len(weight))
    for (terms,), s in zip(rows, size):
        own, times = np.unique(terms, return_counts=True)
        block.bound[own] = np.maximum(block.bound[own], times * weight[own] ** 2 / s)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b.tolist():
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _search(texts: DataFrame, block: Passages, item_type: str, id_type: str) -> DataFrame:
    sent = texts.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        norms = np.sqrt((known.latent**2).sum(axis=1))
        for batch in blocks(batches):
            words = scan_words(batch.column("text"))
            term = _place(known.terms, words.key)
            bound = np.concatenate([[0], np.cumsum(np.where(term >= 0, known.bound[term], 0))])
            text = words.text
            start = np.flatnonzero((np.arange(len(text)) - words.first[text]) % STEP == 0)
            end = np.minimum(start + WINDOW, words.first[text[start] + 1])
            start, end = (x[bound[end] - bound[start] >= CONTAINED - 1e-6] for x in (start, end))
            best: dict[tuple[int, int], tuple] = {}
            for a, b in zip(start.tolist(), end.tolist()):
                terms = term[a:b]
                latent = known.basis[terms[terms >= 0]].sum(axis=0)
                shared = known.latent @ latent
                cosine = shared / (norms * np.sqrt(latent @ latent) + 1e-12)
                row = int(text[a])
                for piece in np.flatnonzero((cosine >= COSINE) & (shared >= CONTAINED * norms**2)).tolist():
                    own = known.words[piece]
                    stretch = words.key[max(a - STEP, words.first[row]) : min(b + STEP, words.first[row + 1])]
                    share = common_subsequence(own, stretch) / len(own)
                    answer = known.answers[piece]
                    answered = len(answer) > 0 and common_subsequence(answer, stretch) == len(answer)
                    if share >= ALONE or share >= WITH_ANSWER and answered:
                        found = (share, answered, float(cosine[piece]), -(a - int(words.first[row])))
                        best[row, known.items[piece]] = max(best.get((row, known.items[piece]), found), found)
            rows = list(best)
            shares = [best[r] for r in rows]
            columns = [[item for _, item in rows], *([s[i] for s in shares] for i in range(3)), [-s[3] for s in shares]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array([r for r, _ in rows], pa.int64())), batch.column("doc_id").take(pa.array([r for r, _ in rows], pa.int64()))]
                + [pa.array(c, t) for c, t in zip(columns, (pa.string() if item_type == "string" else pa.int64(), pa.float64(), pa.bool_(), pa.float64(), pa.int64()))],
                ["row", "doc_id", "item_id", "share", "answered", "cosine", "first_word"],
            )

    return texts.mapInArrow(search, f"row long, doc_id {id_type}, item_id {'string' if item_type == 'string' else 'long'}, share double, answered boolean, cosine double, first_word long")


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where whole texts of ``documents`` (doc_id, text) hold passages of ``benchmark``.

    ``benchmark`` has item_id, text and, if known, answer; else the last sentence is the
    answer.  Items without words are left out; case makes no difference in any script.  Returns row (``xxhash64`` of doc_id and
    text), doc_id, item_id, share (of the passage in the longest common subsequence), answered,
    cosine and first_word (of the window), one row for each row of ``documents`` and item.
    """
    spark = documents.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select("item_id", F.lower("text").alias("text"), F.lower(answer).alias("answer"))
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.lower("text").alias("text"))
    types = dict(items.dtypes)["item_id"], dict(documents.dtypes)["doc_id"]
    found, held = [], []

    def search() -> None:
        block = _read(held)
        block.weight = _inverse_frequencies(texts.select("text"), block.terms)
        _latent_space(spark, block)
        found.append(stored(_search(texts, block, *types)))
        held.clear()

    for row in items.toLocalIterator():
        held.append(row)
        if len(held) == BLOCK:
            search()
    if held or not found:
        if not held:
            return texts.limit(0).select("row", "doc_id", *[F.lit(None).cast(t).alias(n) for n, t in (("item_id", types[0]), ("share", "double"), ("answered", "boolean"), ("cosine", "double"), ("first_word", "long"))])
        search()
    return reduce(DataFrame.union, found).withColumn("item_id", F.col("item_id").cast(types[0]))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no passage of ``benchmark``."""
    leaked = benchmark_passages(documents, benchmark).select(F.col("row").alias("_row")).distinct()
    return documents.join(leaked, F.xxhash64(documents["doc_id"], documents["text"]) == leaked["_row"], "left_anti")


def corpus_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents in ``data_dir``."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return benchmark_passages(read("documents"), read("benchmark")).drop("row")
