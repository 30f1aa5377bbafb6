"""Numbers and running totals in a total order, without a task that holds all rows or one key.

Rows are range-partitioned and sorted, and written once.  Each partition is summed up in a few
rows, from which it learns what lies before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.config import written_once

_PART = "_part"


def in_order(df: DataFrame, *order: str) -> DataFrame:
    """``df`` so that files written from it hold, in name order, its rows in ``order``."""
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def numbered(df: DataFrame, order: list[str], name: str, start: int = 0) -> DataFrame:
    """Add ``name``: a number for each row from ``start`` on, without gaps, in ``order``."""
    at = F.monotonically_increasing_id().alias("_at")
    placed = written_once(in_order(df, *order).select("*", F.spark_partition_id().alias(_PART), at), "numbered")
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = placed.groupBy(_PART).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    parts = parts.select(_PART, (F.coalesce(F.sum("_n").over(before), F.lit(0)) + start - F.col("_first")).alias("_shift"))
    return placed.join(F.broadcast(parts), _PART).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))


def running_totals(df: DataFrame, keys: list[str], order: list[str], value: str, start: DataFrame | None = None) -> DataFrame:
    """Add ``running_sum`` of ``value`` and ``running_count`` through each row of its key, in ``order``.

    ``start`` may give a ``_start`` for each key that its sums begin with.  A key with very many
    rows is spread over many tasks.
    """
    placed = written_once(df.repartitionByRange(*keys, *order).withColumn(_PART, F.spark_partition_id()), "running-totals")
    parts = placed.groupBy(_PART, *keys).agg(F.sum(value).alias("_sum"), F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    if start is not None:
        parts = parts.join(start, keys, "left")
        zero = F.coalesce("_start", F.lit(0.0))
    parts = parts.select(
        _PART, *keys,
        (zero + F.coalesce(F.sum("_sum").over(before), F.lit(0.0))).alias("_sum_before"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
    )
    through = Window.partitionBy(_PART, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = placed.withColumn("_s", F.sum(value).over(through)).withColumn("_c", F.row_number().over(through))
    return local.join(parts, [_PART, *keys]).select(
        *df.columns,
        (F.col("_sum_before") + F.col("_s")).alias("running_sum"),
        (F.col("_n_before") + F.col("_c")).alias("running_count"),
    )
