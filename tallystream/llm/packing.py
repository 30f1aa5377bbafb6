"""Packing documents into batches of similar length.

All sequences of a bucket are padded to its upper length.  Dynamic programming over the
histogram of all lengths finds the bucket bounds with the least padding.  Inside a bucket,
sequences fill batches up to a budget of tokens.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallystream.llm.words import blocks, scan_words

#: Tokens, with padding, that are put in order by one task.
SHARD_TOKENS = 1 << 22


def _last_bucket(best: list[float], number: list[int], lengths: list[int]) -> tuple[list[float], list[int]]:
    """Least padded size of all lengths up to each one with one bucket more, and where that bucket starts.

    A bucket over lengths i to j - 1 holds (number[j] - number[i]) * lengths[j - 1] tokens.  For a fixed
    start that is a line over the upper length, so only lines on the lower envelope are kept.
    """
    total, start = [math.inf], [0]
    lines: deque[int] = deque()

    def crossed(i: int, k: int) -> tuple[float, int]:
        """Line ``k`` is below line ``i`` beyond the quotient of these two."""
        return best[k] - best[i], number[k] - number[i]

    for j, upper in enumerate(lengths, 1):
        new = j - 1
        if best[new] < math.inf:
            while len(lines) > 1:
                (a, b), (c, d) = crossed(lines[-2], lines[-1]), crossed(lines[-1], new)
                if c * b > a * d:
                    break
                lines.pop()
            lines.append(new)
        while len(lines) > 1 and best[lines[1]] - number[lines[1]] * upper < best[lines[0]] - number[lines[0]] * upper:
            lines.popleft()
        total.append(best[lines[0]] + (number[j] - number[lines[0]]) * upper if lines else math.inf)
        start.append(lines[0] if lines else 0)
    return total, start


def best_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least padding.

    ``counts[i]`` is the number of sequences of length ``i``.  Time and memory grow with the
    number of different lengths times ``buckets``.
    """
    lengths = np.flatnonzero(counts).tolist()
    if not lengths:
        return []
    number = [0, *np.cumsum(counts[lengths]).tolist()]
    best, starts = [0, *[math.inf] * len(lengths)], []
    for _ in range(min(buckets, len(lengths))):
        best, start = _last_bucket(best, number, lengths)
        starts.append(start)
    bounds, end = [], len(lengths)
    for start in reversed(starts):
        bounds.append(lengths[end - 1])
        end = start[end]
    return bounds[::-1]


def packed(documents: DataFrame, max_tokens: int = 2048, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Batches for training from the whole texts of ``documents`` (doc_id, text).

    Tokens are words and, after each document, an end; a tokenizer's output can be packed
    by joining its tokens with spaces.  Longer documents are cut into pieces of
    ``max_tokens``, which joined give the text back.  Returns doc_id, piece (from 0), text,
    n_tokens, padded_tokens (the bucket's length), shard and batch; padded_tokens, shard and
    batch together name a batch, which never holds over ``batch_tokens`` with padding.  A
    null or empty text is a single end.  Repeated rows stay.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = scan_words(block.column("text"))
            tokens = words.counts + 1
            many = -(-tokens // max_tokens)
            row = np.repeat(np.arange(len(block)), many)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            first = words.first[row] + piece * max_tokens
            inside = (piece > 0) & (first < words.first[row + 1])
            begin = np.where(piece == 0, words.text_start[row], words.text_start[row + 1])
            begin[inside] = words.start[first[inside]]
            offsets = np.append(begin, len(words.data)).astype(np.int32)
            text = pa.StringArray.from_buffers(len(row), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(words.data)))
            size = np.minimum(tokens[row] - piece * max_tokens, max_tokens)
            yield pa.record_batch([block.column("doc_id").take(pa.array(row)), pa.array(piece), text, pa.array(size)], ["doc_id", "piece", "text", "n_tokens"])

    pieces = documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece long, text string, n_tokens long")
    counts = np.zeros(max_tokens + 1, np.int64)
    for r in pieces.groupBy("n_tokens").count().collect():  # a row for each length
        counts[r.n_tokens] = r["count"]
    bounds = best_bounds(counts, buckets)
    bucket = F.lit(max_tokens)
    shards = F.lit(1)
    for low, high in reversed(list(zip([0, *bounds], bounds))):
        inside = F.col("n_tokens") <= high
        bucket = F.when(inside, high).otherwise(bucket)
        shards = F.when(inside, -(-int(counts[low + 1 : high + 1].sum()) * high // SHARD_TOKENS)).otherwise(shards)
    spread = pieces.withColumns({"at": F.monotonically_increasing_id(), "padded_tokens": bucket.cast("long"), "shards": shards})
    spread = spread.withColumn("shard", F.pmod(F.xxhash64("at"), F.col("shards")).cast("long"))
    place = F.row_number().over(Window.partitionBy("padded_tokens", "shard").orderBy("at")) - 1
    each = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_tokens")), F.lit(1))
    return spread.withColumn("batch", F.floor(place / each)).select("doc_id", "piece", "text", "n_tokens", "padded_tokens", "shard", "batch")


def corpus_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches from all documents in ``data_dir``."""
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"))
