"""From raw documents to training batches, in stages that each write their result.

Every stage takes the documents that the one before it kept, and the folder with the
other tables.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.llm import decontamination, near_copies, packing, quality, suffixes
from tallystream.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rejects documents that break the quality rules."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has too."""
    return suffixes.without_repeated_passages(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs documents into batches of similar length."""
    return packing.packed(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
