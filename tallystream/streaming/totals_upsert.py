"""Keep a table of the latest total per country and window from the output topic.

Each micro-batch adds the latest total and the number of emissions of the keys that it holds, as
a partition of its own.  Reading the table takes the total that arrived last and adds up the
emissions.  A retried micro-batch replaces its partition, so a stop and restart neither loses nor
doubles any message's effect, and no table is rewritten as it grows.

A stream with a new checkpoint continues an existing table; messages that it reads again count
as emitted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.config import use_utc
from tallystream.operators.upsert import LATEST_SCHEMA, TABLE_COLUMNS, latest_per_key, newest
from tallystream.operators.windows import decode_totals
from tallystream.sources.tables import written_so_far


def _merge_into(table_root: str):
    def merge(total_messages: DataFrame, batch_id: int) -> None:
        # The query id belongs to the checkpoint and outlives restarts.
        query = total_messages.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        rows = latest_per_key(decode_totals(total_messages)).withColumns({"query": F.lit(query), "batch": F.lit(batch_id)})
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("query", "batch").parquet(table_root)

    return merge


def start_totals_upsert(
    spark: SparkSession,
    total_messages: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Merge every micro-batch of ``total_messages`` into the table under ``table_root``."""
    use_utc(spark)
    writer = total_messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_merge_into(table_root))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_table(spark: SparkSession, table_root: str) -> DataFrame:
    """One row per country and window, with the total that arrived last."""
    return newest(written_so_far(spark, table_root, LATEST_SCHEMA)).select(*TABLE_COLUMNS)
