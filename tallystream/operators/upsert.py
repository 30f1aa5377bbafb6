"""A keyed table of the latest total per country and window.

Messages on the output topic are applied in arrival order (``msg_ts``,
``msg_partition``, ``msg_offset``); for each key the last-arriving total wins.
Merging is idempotent: the table remembers, per topic partition, the highest
offset it has applied, and messages at or below it are skipped, so replaying
a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_COLUMNS = ["country", "windowStart", "windowEnd", "totalAmount", "emitted_at", "emissions"]

#: Rows of ``latest_per_key`` as they are stored.
LATEST_SCHEMA = (
    "country string, windowStart bigint, windowEnd bigint, totalAmount double, emitted_at timestamp, "
    "_arrival struct<ts: timestamp, p: int, o: bigint>, emissions bigint"
)


def _arrival():
    return F.struct(
        F.col("msg_ts").alias("ts"), F.col("msg_partition").alias("p"), F.col("msg_offset").alias("o")
    )


def latest_per_key(decoded: DataFrame) -> DataFrame:
    """Reduce well-formed decoded totals to one row per (country, windowStart)."""
    good = decoded.where(~F.col("malformed"))
    return (
        good.groupBy("country", "windowStart")
        .agg(
            F.max(
                F.struct(
                    _arrival().alias("arrival"),
                    F.col("windowEnd").alias("windowEnd"),
                    F.col("totalAmount").alias("totalAmount"),
                )
            ).alias("_last"),
            F.count(F.lit(1)).alias("emissions"),
        )
        .select(
            "country",
            "windowStart",
            F.col("_last.windowEnd").alias("windowEnd"),
            F.col("_last.totalAmount").alias("totalAmount"),
            F.col("_last.arrival.ts").alias("emitted_at"),
            F.col("_last.arrival").alias("_arrival"),
            "emissions",
        )
    )


def applied_offsets(decoded: DataFrame) -> DataFrame:
    """Highest offset applied per topic partition."""
    return decoded.groupBy("msg_partition").agg(F.max("msg_offset").alias("applied_offset"))


def not_applied(batch: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages of ``batch`` beyond the applied ``offsets`` of their topic partition."""
    return batch.join(offsets, "msg_partition", "left").where(
        F.col("applied_offset").isNull() | (F.col("msg_offset") > F.col("applied_offset"))
    ).drop("applied_offset")


def newest(rows: DataFrame) -> DataFrame:
    """Reduce results of ``latest_per_key`` over separate messages to one row per key."""
    return rows.groupBy("country", "windowStart").agg(
        F.max(F.struct("_arrival", "windowEnd", "totalAmount")).alias("_last"),
        F.sum("emissions").alias("emissions"),
    ).select(
        "country",
        "windowStart",
        F.col("_last.windowEnd").alias("windowEnd"),
        F.col("_last.totalAmount").alias("totalAmount"),
        F.col("_last._arrival.ts").alias("emitted_at"),
        F.col("_last._arrival").alias("_arrival"),
        "emissions",
    )


def merge_latest(
    table: DataFrame, offsets: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of decoded total messages into ``(table, offsets)``.

    ``table`` carries the hidden ``_arrival`` column of ``latest_per_key``.
    Returns the new table and the new applied offsets.
    """
    fresh = not_applied(batch, offsets)
    new_offsets = (
        offsets.unionByName(applied_offsets(fresh))
        .groupBy("msg_partition")
        .agg(F.max("applied_offset").alias("applied_offset"))
    )
    return newest(table.unionByName(latest_per_key(fresh))), new_offsets
