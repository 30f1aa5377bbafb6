"""Finding stretches of words that earlier documents already contain.

A window is a fixed number of consecutive words of one document.  Comparing all
windows of a corpus would move a row per word, so the work goes in three steps:

1. Each window names one *landmark*, a key that depends on the window's words alone,
   so equal windows name equal landmarks.  Neighbouring windows mostly share one, and
   only the distinct landmarks of a document are shuffled.
2. Windows whose landmark occurs in one document only are unique.  The others are
   compared by a key of all their words together with the landmark.
3. The smallest ``doc_id`` that has a window keeps it; other documents lose its words.

Whole copies of a text are settled before: only the copy with the smallest ``doc_id`` is
compared.  The last steps shuffle texts once, by a key of their row.  Every aggregate is a minimum or maximum, combined before the shuffle, and joins
may split a frequent key, so a passage in a third of all documents stays spread out.

Rows without a ``doc_id`` neither lose words nor take any from others.  Repeated rows
are treated alike and all stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallystream.llm.storage import stored
from tallystream.llm.words import Words, blocks, scan_words, stretch_keys

#: Gives, for the windows that start at the given words, their landmarks.
Landmarks = Callable[[Words, np.ndarray, int], np.ndarray]

#: Identify a row by its doc_id and text; neither is ever null.
ROW = {"_row": "xxhash64(doc_id, text)", "_row_check": "hash(doc_id, text)"}

#: Identify a text.
TEXT = {"_text": "xxhash64(text)", "_text_check": "hash(text)"}

#: In place of first words: all windows of the text.
ALL = -1


def with_repeats(documents: DataFrame, landmarks: Landmarks, window: int) -> DataFrame:
    """``documents`` with a column ``_starts``: the windows that a smaller ``doc_id`` has too.

    Windows are given by the index of their first word; see ``covered``.
    """
    rows = documents.withColumns({k: F.expr(v) for k, v in ROW.items()})
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.where("doc_id IS NOT NULL").withColumns({k: F.expr(v) for k, v in (ROW | TEXT).items()})

    same = texts.groupBy("_text", "_text_check").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high")
    copies = stored(texts.select(*ROW, "_text", "_text_check", "doc_id").join(same, ["_text", "_text_check"]).where("doc_id > low").select(*ROW).distinct())

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = scan_words(block.column("text"))
            at = words.windows(window)
            text, mark = words.text[at], landmarks(words, at, window)
            new = np.ones(len(at), bool)
            new[1:] = (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])
            found = block.select([*ROW, "_text"]).take(pa.array(text[new]))
            yield found.append_column("landmark", pa.array(mark[new].view(np.int64)))

    sampled = texts.select(*ROW, "_text", "text").mapInArrow(sample, "_row long, _row_check int, _text long, landmark long")
    shared = sampled.groupBy("landmark").agg(F.min("_text").alias("low"), F.max("_text").alias("high")).where("low < high").select("landmark")
    flagged = sampled.drop("_text").join(shared, "landmark").groupBy(*ROW).agg(F.collect_set("landmark").alias("_landmarks"))
    flagged = stored(flagged.join(copies, [*ROW], "left_anti"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = scan_words(block.column("text"))
            at = words.windows(window)
            text, mark = words.text[at], landmarks(words, at, window)
            wanted = np.unique(block.column("_landmarks").flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            keep = wanted[np.minimum(np.searchsorted(wanted, mark), len(wanted) - 1)] == mark
            at, text, mark = at[keep], text[keep], mark[keep]
            key = stretch_keys(words.key, at, at + window)
            for low in range(0, len(at), 100_000):
                part = slice(low, low + 100_000)
                found = block.select([*ROW, "doc_id"]).take(pa.array(text[part]))
                found = found.append_column("start", pa.array((at[part] - words.first[text[part]]).astype(np.int32)))
                found = found.append_column("key", pa.array(key[part].view(np.int64)))
                yield found.append_column("key_check", pa.array((mark[part] >> np.uint64(32)).astype(np.uint32).view(np.int32)))

    windows = rows.join(flagged, [*ROW]).mapInArrow(compare, f"_row long, _row_check int, doc_id {id_type}, start int, key long, key_check int")
    first = windows.groupBy("key", "key_check").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").drop("high")
    repeated = windows.join(first, ["key", "key_check"]).where("doc_id > low").groupBy(*ROW).agg(F.collect_set("start").alias("_starts"))
    repeated = repeated.union(copies.withColumn("_starts", F.array(F.lit(ALL))))
    return rows.join(repeated, [*ROW], "left").drop(*ROW).withColumn("_starts", F.coalesce("_starts", F.array().cast("array<int>")))


def covered(words: Words, starts: pa.Array, window: int) -> np.ndarray:
    """Which words lie in a window that begins at one of their text's ``starts``.

    The start ``ALL`` stands for every window of the text.
    """
    sizes = np.diff(starts.offsets.to_numpy())
    at, text = starts.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(sizes)), sizes)
    whole = np.zeros(len(sizes), bool)
    whole[text[at == ALL]] = True
    whole &= words.counts >= window
    at = (at + words.first[text])[at != ALL]
    change = np.bincount(at, minlength=len(words.key) + window + 1).astype(np.int64)
    change[window:] -= change[: len(change) - window].copy()
    return (np.cumsum(change)[: len(words.key)] > 0) | np.repeat(whole, words.counts)
