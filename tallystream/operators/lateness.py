"""Per-record lateness in arrival order: the batch form of the watermark.

A message is late when its window had already closed when it arrived: the
largest event time among strictly earlier arrivals, ``max_before``, has reached
``windowEnd + delay``.  A message behind the watermark whose window is still
open counts.  Spark's streaming watermark advances only between micro-batches,
so a stream drops a subset of what this rule drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.config import ARRIVAL_ORDER, DELAY_MS, WINDOW_MS, written_once
from tallystream.operators.running import block_count, running_max
from tallystream.operators.windows import window_start


def with_arrival_max(
    df: DataFrame, order_cols=ARRIVAL_ORDER, ms_col: str = "event_ms", num_blocks: int | None = None
) -> DataFrame:
    """Add ``max_before`` and ``max_seen`` (the running maximum of ``ms_col`` in
    arrival order) and ``overall_max``, the largest value over all rows."""
    # A range shuffle reads its input twice, once to find the ranges; written rows are decoded only once.
    num_blocks = num_blocks or block_count(df)
    return running_max(written_once(df, "arrivals"), ms_col, list(order_cols), None, "max_before", "max_seen", num_blocks, "overall_max")


def late_flag(
    ms: Column, max_before: Column, delay_ms: int = DELAY_MS, size_ms: int = WINDOW_MS
) -> Column:
    """True when the window of ``ms`` closed before the message arrived."""
    end = window_start(ms, size_ms) + F.lit(size_ms)
    return F.coalesce(end + F.lit(delay_ms) <= max_before, F.lit(False))


def with_late(df: DataFrame, delay_ms: int = DELAY_MS, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``late`` from ``event_ms`` and ``max_before``."""
    return df.withColumn("late", late_flag(F.col("event_ms"), F.col("max_before"), delay_ms, size_ms))


def closed(window_end: Column, overall_max: Column, delay_ms: int = DELAY_MS) -> Column:
    """A window is closed once the largest event time reaches its end plus the delay."""
    return window_end + F.lit(delay_ms) <= overall_max
