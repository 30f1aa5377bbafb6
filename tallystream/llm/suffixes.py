"""Removing repeated passages with a sparse suffix array.

A full suffix array of a corpus has an entry per word.  Here only suffixes at
minimisers are retained: the position whose next eight words have the smallest key of
all such positions in a window.  The choice depends on content alone, so two copies of
a passage retain the same suffixes.  Sorting brings equal suffixes next to each other;
suffixes whose first words have no equal neighbour in another document are dropped.
The rest are extended to the left and right to every window around them, and windows
that match in full are repeated text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.llm.repeats import covered, with_repeats
from tallystream.llm.words import Words, blocks, scan_words, stretch_keys

#: Words that are compared first at a retained suffix.
PREFIX_WORDS = 8


def minimisers(words: Words, at: np.ndarray, window: int) -> np.ndarray:
    """For each window, the key of the suffix prefix that its minimiser retains."""
    prefix = min(PREFIX_WORDS, window)
    n = len(words.key) - prefix + 1
    if not len(at):
        return np.zeros(0, np.uint64)
    first = np.arange(n)
    least = stretch_keys(words.key, first, first + prefix)
    span, width = window - prefix + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[at], least[at + span - width])


def repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Documents that repeat ``window`` or more words of a document with a smaller id.

    Returns doc_id, n_words, n_removed (words inside repeated passages) and spans (the
    passages as first word and number of words), one row per such row of ``documents``
    (doc_id, text).  Null and short texts and rows without a doc_id have no passages,
    so an empty table and one without repeats give no rows.
    """
    found = with_repeats(documents.select("doc_id", "text"), minimisers, window).where("size(_starts) > 0")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = scan_words(block.column("text"))
            gone = covered(words, block.column("_starts"), window)
            inside = np.concatenate([[0], np.cumsum(gone)])
            edge = np.ones(len(gone) + 1, bool)
            edge[1:-1] = gone[1:] != gone[:-1]
            edge[words.first] = True
            begin = np.flatnonzero(edge[:-1] & gone)
            size = np.append(np.flatnonzero(edge), len(gone))[np.searchsorted(np.flatnonzero(edge), begin) + 1] - begin
            text = np.searchsorted(words.first, begin, side="right") - 1
            spans = pa.StructArray.from_arrays([pa.array((begin - words.first[text]).astype(np.int32)), pa.array(size.astype(np.int32))], ["first_word", "n_words"])
            offsets = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
            result = pa.record_batch(
                [block.column("doc_id"), pa.array(words.counts), pa.array(np.diff(inside[words.first])), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                ["doc_id", "n_words", "n_removed", "spans"],
            )
            yield result.filter(pc.greater(result.column("n_removed"), 0))  # copies can be shorter than a window

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(measure, f"doc_id {id_type}, n_words long, n_removed long, spans array<struct<first_word: int, n_words: int>>")


def without_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``; the first copy stays.

    Text between the remaining words is kept as it was.  Documents of which no word is
    left go; texts that had no words to begin with stay.  A column ``n_chars`` is set to
    the new length; others pass through.
    """
    rows = with_repeats(documents, minimisers, window)
    whole, hit = rows.where("size(_starts) = 0").drop("_starts"), rows.where("size(_starts) > 0")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = scan_words(block.column("text"))
            gone = covered(words, block.column("_starts"), window)
            until = np.append(words.start[1:], len(words.data))  # a word goes with the space after it
            until = np.minimum(until, words.text_start[1:][words.text])
            change = np.zeros(len(words.data) + 1, np.int64)
            np.add.at(change, words.start[gone], 1)
            np.add.at(change, until[gone], -1)
            keep = np.cumsum(change[:-1]) == 0
            offsets = np.concatenate([[0], np.cumsum(keep)])[words.text_start].astype(np.int32)
            text = pa.StringArray.from_buffers(len(block), pa.py_buffer(offsets), pa.py_buffer(words.data[keep]))
            left = words.counts - np.add.reduceat(np.append(gone, False), np.minimum(words.first[:-1], len(gone))) * (words.counts > 0)
            block = block.set_column(block.schema.get_field_index("text"), "text", text).drop_columns(["_starts"])
            yield block.filter(pa.array(left > 0))

    left = hit.mapInArrow(cut, whole.schema)
    if "n_chars" in documents.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return whole.union(left)


def corpus_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across the corpus in ``data_dir``."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
