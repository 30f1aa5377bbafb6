"""Near-duplicate documents by circulant MinHash.

MinHash needs many random orders of all shingles.  Here two permutations make them all:
the first scatters the shingles over a circle, the second ranks the places of the
circle, and turning the ranking by one place gives the next order.  Bands of signature
values propose pairs, which are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.llm.components import components
from tallystream.llm.storage import stored
from tallystream.llm.words import Words, blocks, mix, scan_words, stretch_keys

PLACES = 1 << 20
#: A pair at similarity 0.8 misses all of 32 bands of 4 with probability (1 - 0.8**4)**32 < 5e-8.
BANDS, BAND_ROWS = 32, 4


def _ranking() -> np.ndarray:
    """The second permutation, written out far enough to be turned."""
    order = np.argsort(mix(np.arange(1, PLACES + 1, dtype=np.uint64))).astype(np.uint32)
    return np.concatenate([order, order[: BANDS * BAND_ROWS]])


def signature(shingles: np.ndarray, ranking: np.ndarray) -> np.ndarray:
    """The least rank among the shingles' places, for each turn of the ranking."""
    turns = np.lib.stride_tricks.sliding_window_view(ranking, BANDS * BAND_ROWS)
    places = (mix(shingles ^ np.uint64(0xA5A5A5A5)) >> np.uint64(44)).astype(np.int64)
    parts = [turns[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)]
    return np.minimum.reduce(parts)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's distinct shingles; a shorter text is one shingle, one without words none."""
    counts = words.counts
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.cumsum(many)
    at = np.arange(ends[-1]) + np.repeat(words.first[:-1] - ends + many, many)
    keys = stretch_keys(words.key, at, np.minimum(at + size, np.repeat(words.first[1:], many)))
    return [np.unique(x) for x in np.split(keys, ends[:-1])]


def near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups ``documents`` (doc_id, text) whose shingle sets are similar.

    Two documents are linked if their sets' intersection is at least ``percent`` (80 or
    more) of the union; words differ only if they do beyond the case of A-Z.  Returns for
    every row: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links), kept (whether that is its own) and row (``xxhash64`` of doc_id and text).  Rows without words or doc_id are linked
    with nothing and kept.  Repeated rows are linked, and kept or not together.

    Equal sets form one class before anything is compared.  In a band, every class is
    compared with its hub, the class that meets the most others over all bands: in a large
    group of edited copies that is the text they stem from, or the one closest to it.  Only
    classes that this leaves apart from their hub are compared with its other classes, by
    the few shingles in which each differs from the hub.  So most members cost one
    comparison, and no link is lost.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = _ranking()
        for block in blocks(batches):
            sets = shingle_sets(scan_words(block.column("text"), lower=True), shingle_words)
            names, bands = [], []
            for s in sets:
                names.append(s.sum(dtype=np.uint64).tobytes() + mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64).tobytes() if len(s) else None)
                if len(s) * (100 - percent) < percent:  # one shingle more or less is too many: equal sets only
                    bands.append(None)
                    continue
                rows = signature(s, ranking).reshape(BANDS, BAND_ROWS).astype(np.uint64)
                key = np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND_ROWS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
                bands.append(key.view(np.int64))
            yield pa.record_batch(
                [block.column("row"), block.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_shingles", "name", "bands"],
            )

    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    signed = stored(texts.mapInArrow(sign, f"row long, doc_id {id_type}, n_shingles long, name binary, bands array<long>"))
    classes = signed.where("doc_id IS NOT NULL AND name IS NOT NULL").groupBy("name").agg(F.min("doc_id").alias("low"), F.min("row").alias("row"))

    signatures = signed.where("doc_id IS NOT NULL AND bands IS NOT NULL").groupBy("name").agg(F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    entries = signatures.select("name", "n", F.explode("bands").alias("band"))
    met = entries.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")  # bands of one class propose nothing
    entries = stored(entries.join(met, "band"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(scan_words(block.column("text"), lower=True), shingle_words)
            yield pa.record_batch([block.column("name"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["name", "shingles"])

    needed = entries.select("name").distinct().join(classes, "name").select("name", "row")
    sets = stored(texts.join(needed, "row").select("name", "text").dropDuplicates(["name"]).mapInArrow(gather, "name binary, shingles array<long>"))

    def similar(difference: F.Column, total: F.Column) -> F.Column:
        """Whether two sets of ``total`` elements, ``difference`` of them in one set only, are linked."""
        return difference * (100 + percent) <= total * (100 - percent)

    ranked = entries.drop("met").join(entries.groupBy("name").agg(F.sum("met").alias("met")), "name")
    hubs = ranked.groupBy("band").agg(F.max(F.struct("met", "name", "n")).alias("hub"))
    stars = ranked.join(hubs, "band").where("name <> hub.name").select(F.col("hub.name").alias("hub"), F.col("hub.n").alias("m"), "name", "n").distinct()
    stars = stars.join(sets.toDF("hub", "x"), "hub").join(sets.toDF("name", "y"), "name")
    stars = stored(stars.select("hub", "m", "name", "n", F.concat(F.array_except("x", "y"), F.array_except("y", "x")).alias("odd")))
    links = stars.where(similar(F.size("odd"), F.col("m") + F.col("n"))).select(F.col("hub").alias("a"), F.col("name").alias("b"))

    # Two sets differ where exactly one of them differs from their hub.
    group = stored(components(links))
    placed = stars.join(group.toDF("name", "component"), "name", "left").join(group.toDF("hub", "center"), "hub", "left")
    placed = placed.select("hub", "name", "n", "odd", F.size("odd").alias("d"), F.coalesce("component", "name").alias("component"), F.coalesce("center", "hub").alias("center"))
    loose = placed.where("component <> center").select("hub", *(F.col(c).alias(f"other_{c}") for c in ("name", "n", "odd", "d", "component")))
    total = F.col("n") + F.col("other_n")
    rest = loose.join(placed, "hub").where("component <> other_component").where(similar(F.abs(F.col("d") - F.col("other_d")), total))
    rest = rest.where(similar(F.col("d") + F.col("other_d") - 2 * F.size(F.array_intersect("odd", "other_odd")), total))
    group = components(links.union(rest.select("name", "other_name")))

    named = classes.join(group, classes["name"] == group["node"], "left").select("name", "low", F.coalesce("component", "name").alias("component"))
    least = named.groupBy("component").agg(F.min("low").alias("component_id"))
    ids = named.join(least, "component").select("name", "component_id")
    found = signed.select("doc_id", "n_shingles", "row", F.when(F.col("doc_id").isNotNull(), F.col("name")).alias("name")).join(ids, "name", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row")
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "row")


def without_near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group, that with the smallest ``doc_id``."""
    dropped = near_copies(documents.select("doc_id", "text"), shingle_words, percent).where("NOT kept").select(F.col("row").alias("_row")).distinct()
    return documents.join(dropped, F.xxhash64(documents["doc_id"], documents["text"]) == dropped["_row"], "left_anti")


def corpus_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents in ``data_dir`` that share 80 % of their pairs of words."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
