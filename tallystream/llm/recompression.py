"""Removing repeated word windows by recompression.

Recompression replaces a sequence by shorter and shorter ones: each round first names
every run of one symbol, then every pair of neighbours of which the left one falls in
one half of the alphabet and the right one in the other.  Names are 64-bit keys made
from what they stand for, so all tasks of a Spark job give equal runs and pairs the same
name, and no table of names has to be agreed on between rounds.

What a symbol stands for is settled by a few words around it, its context.  Two equal
windows therefore hold the same symbols wherever the context lies inside, and the
longest of these names the window.  Windows whose symbol occurs in other documents too
are then compared word for word by their keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.repeats import covered, with_repeats
from tallystream.llm.words import Words, blocks, mix, scan_words

ROUNDS = 4


def _run_round(symbols: tuple, level: int) -> tuple:
    """Names runs, then pairs.  A symbol has a key, words, text, and context from-to."""
    key, size, text, low, high = symbols
    n = len(key)
    joined = np.zeros(n + 1, bool)  # whether a symbol continues the one before it
    joined[1:n] = (key[1:] == key[:-1]) & (text[1:] == text[:-1])
    first = np.flatnonzero(~joined[:n])
    last = np.append(first[1:], n) - 1
    edge = np.ones(n + 1, bool)
    edge[1:n] = text[1:] != text[:-1]
    # That a run ends here shows only from its neighbours; at a text's edge, from beyond it.
    low = np.where(edge[first], low[first] - 1, low[first - 1])
    high = np.where(edge[last + 1], high[last] + 1, high[np.minimum(last + 1, n - 1)])
    length = (last - first + 1).astype(np.uint64)
    key = np.where(length > 1, mix(key[first] + length * np.uint64(2 * level + 3)), key[first])
    size, text, n = np.add.reduceat(size, first), text[first], len(first)

    right = (mix(key + np.uint64(level)) >> np.uint64(63)).astype(bool)
    same = np.zeros(n + 1, bool)
    same[1:n] = text[1:] == text[:-1]
    pair = np.zeros(n + 1, bool)  # whether a symbol is the right part of a pair
    pair[1:n] = same[1:n] & right[1:] & ~right[:-1]
    first = np.flatnonzero(~pair[:n])
    last = first + pair[first + 1]
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, n - 1)
    single = first == last
    new_low = np.where(single & right[first], np.where(same[first], low[before], low[first] - 1), low[first])
    new_high = np.where(single & ~right[first], np.where(same[last + 1], high[after], high[last] + 1), high[last])
    named = np.where(single, key[first], mix(key[first] * np.uint64(0x9E3779B97F4A7C15) + key[last]))
    return named, np.add.reduceat(size, first), text[first], new_low, new_high


def longest_symbols(words: Words, at: np.ndarray, window: int) -> np.ndarray:
    """For each window, the key of the longest symbol that its own words settle."""
    found = np.zeros(len(at), np.uint64)
    if not len(at):
        return found
    n = len(words.key)
    position = np.arange(n)
    levels = [(words.key, np.ones(n, np.int64), words.text, position, position + 1)]
    for level in range(ROUNDS):
        levels.append(_run_round(levels[-1], level))
    todo = np.arange(len(at))
    for key, size, _, low, high in reversed(levels):
        # Symbols settled by window s: those with low >= s and high <= s + window.
        begin = np.searchsorted(low, at[todo])
        end = np.searchsorted(high, at[todo] + window, side="right")
        some = end > begin
        begin, end, here = begin[some], end[some], todo[some]
        best = (np.uint64(255) - np.minimum(size, 255).astype(np.uint64) << np.uint64(56)) | (key >> np.uint64(8))
        width, depth = 1, np.frexp(end - begin)[1] - 1
        for k in range(int(depth.max(initial=0)) + 1):
            use = depth == k
            found[here[use]] = np.minimum(best[begin[use]], best[end[use] - width])
            if len(best) > width:
                best = np.minimum(best[:-width], best[width:])
            width *= 2
        todo = todo[~some]
        if not len(todo):
            break
    return found


def without_repeated_windows(documents: DataFrame, window: int = 50) -> DataFrame:
    """Removes each word covered by a window that a smaller ``doc_id`` also has.

    Windows are judged on the input, not on what is left.  Returns for every row of
    ``documents`` (doc_id, text): doc_id, n_words, n_removed and kept_text, the remaining
    words joined by one space, with kept_sha256, the hex digest of its UTF-8 bytes.  Null
    and empty texts have no words.  A row without doc_id keeps all its words; rows that
    share a doc_id take none from each other.
    """
    rows = with_repeats(documents.select("doc_id", "text"), longest_symbols, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = scan_words(block.column("text"))
            kept = ~covered(words, block.column("_starts"), window)
            start, end, text = words.start[kept], words.end[kept], words.text[kept]
            more = np.zeros(len(text), bool)  # whether another kept word of the text follows
            more[:-1] = text[1:] == text[:-1]
            data = words.data.copy()
            data[end[more]] = 0x20
            change = np.zeros(len(data) + 2, np.int8)
            change[start] += 1
            change[end + more] -= 1
            keep = np.cumsum(change[: len(data)], dtype=np.int8) > 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[words.text_start].astype(np.int32)
            body = data[keep]
            digests = [hashlib.sha256(body[a:b]).hexdigest() for a, b in zip(offsets, offsets[1:])]
            total = np.bincount(text, minlength=len(block))
            yield pa.record_batch(
                [
                    block.column("doc_id"),
                    pa.array(words.counts),
                    pa.array(words.counts - total),
                    pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(body)),
                    pa.array(digests, pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept_text string, kept_sha256 string")


def corpus_without_repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and digests of the corpus in ``data_dir`` after the removal."""
    return without_repeated_windows(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept_text")
