"""Windows that a stopped order-totals stream still holds in its saved state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import use_utc


def pending_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Country, window and sum so far of every window open in the state under ``checkpoint``.

    Reading leaves the state as it is; the stream can be started again on it.
    """
    use_utc(spark)
    state = spark.read.format("statestore").load(checkpoint)
    window = next(f.name for f in state.schema["key"].dataType if f.name != "country")
    total = state.schema["value"].dataType.names[0]
    return state.select(
        F.col("key.country").alias("country"),
        F.unix_millis(F.col("key")[window]["start"]).alias("windowStart"),
        F.unix_millis(F.col("key")[window]["end"]).alias("windowEnd"),
        F.col("value")[total].alias("pendingAmount"),
    )
