"""Tumbling event-time windows, window totals and the total-message codec."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.config import WINDOW_MS
from tallystream.functions import json_fields as J

TOTAL_FIELDS = ["country", "windowStart", "windowEnd", "totalAmount"]


def window_start(ms: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned, half-open window holding epoch millisecond ``ms``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def with_window(df: DataFrame, size_ms: int = WINDOW_MS, ms_col: str = "event_ms") -> DataFrame:
    return df.withColumn("windowStart", window_start(F.col(ms_col), size_ms)).withColumn(
        "windowEnd", F.col("windowStart") + F.lit(size_ms)
    )


def window_totals(
    df: DataFrame, size_ms: int = WINDOW_MS, ms_col: str = "event_ms", amount_col: str = "amount"
) -> DataFrame:
    """Sum ``amount`` per exact country string and window.

    The key is the exact string: no trimming or case folding.  Partial sums are
    taken before the shuffle, so a dominant country costs one row per task.
    """
    return (
        with_window(df, size_ms, ms_col)
        .groupBy("country", "windowStart")
        .agg(F.sum(F.col(amount_col)).alias("totalAmount"))
        .select(
            "country",
            "windowStart",
            (F.col("windowStart") + F.lit(size_ms)).alias("windowEnd"),
            "totalAmount",
        )
    )


def stream_window_totals(
    df: DataFrame, size: str = "1 minute", delay: str = "5 seconds", amount_col: str = "amount"
) -> DataFrame:
    """The streaming form: watermark on ``event_time``, then totals per country and window."""
    return (
        df.withWatermark("event_time", delay)
        .groupBy(F.col("country"), F.window("event_time", size))
        .agg(F.sum(F.col(amount_col)).alias("totalAmount"))
        .select(
            "country",
            F.unix_millis(F.col("window.start")).alias("windowStart"),
            F.unix_millis(F.col("window.end")).alias("windowEnd"),
            "totalAmount",
        )
    )


def encode_totals(df: DataFrame) -> DataFrame:
    """Add ``value``: compact camelCase JSON ``{country, windowStart, windowEnd, totalAmount}``."""
    body = F.struct(*[F.col(c) for c in TOTAL_FIELDS])
    return df.withColumn("value", F.to_json(body, {"ignoreNullFields": "false"}))


def decode_totals(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Read total messages into typed columns plus ``malformed``.

    Well-formed means: a JSON object whose ``country`` is a string,
    ``windowStart``/``windowEnd`` integral numbers and ``totalAmount`` any
    number.  Otherwise all four columns are null.
    """
    p = J.parse_object(F.col(value_col), TOTAL_FIELDS)
    out = J.evaluate_once(df, p, "_t")
    t = F.col("_t")
    integral = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
    ok = (
        J.is_object(t)
        & J.is_string(t["country"])
        & J.json_type(t["windowStart"]).rlike(integral)
        & J.json_type(t["windowEnd"]).rlike(integral)
        & J.is_number(t["totalAmount"])
    )
    ok = F.coalesce(ok, F.lit(False))
    return out.select(
        *df.columns,
        F.when(ok, J.scalar_text(t["country"])).alias("country"),
        F.when(ok, F.try_variant_get(t["windowStart"], "$", "bigint")).alias("windowStart"),
        F.when(ok, F.try_variant_get(t["windowEnd"], "$", "bigint")).alias("windowEnd"),
        F.when(ok, J.as_double(t["totalAmount"])).alias("totalAmount"),
        (~ok).alias("malformed"),
    )
