"""Event time of decoded orders, with the processing-time fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.config import resolve_now
from tallystream.functions.timestamps import iso_instant_ms


def with_event_time(
    df: DataFrame, now=None, accept_offsets: bool = True, timestamp_col: str = "timestamp"
) -> DataFrame:
    """Add ``event_ms``, ``event_time`` and ``fallback``.

    ``event_ms`` is the instant named by the timestamp text; when the text is
    unusable it is ``now`` and ``fallback`` is true.  The fallback is the
    outermost expression, so ``event_time`` is never null and the windowing
    filter on it folds away.
    """
    now_ms = F.unix_millis(resolve_now(now))
    parsed = iso_instant_ms(F.col(timestamp_col), accept_offsets)
    out = df.withColumn("_parsed_ms", parsed)
    return out.select(
        *df.columns,
        F.coalesce(F.col("_parsed_ms"), now_ms).alias("event_ms"),
        F.timestamp_millis(F.coalesce(F.col("_parsed_ms"), now_ms)).alias("event_time"),
        F.col("_parsed_ms").isNull().alias("fallback"),
    )
