"""Shared first steps of the jobs over the input topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import resolve_now, use_utc
from tallystream.operators.decode import decode_orders
from tallystream.operators.event_time import with_event_time
from tallystream.sources.tables import read_order_messages, table_path


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_order_messages(spark, table_path(data_dir, "order_messages"))


def run_now(msgs: DataFrame, now=None) -> Column:
    """The instant a run stamps on sentinels and fallbacks.

    By default a batch run happens when the last message of the topic arrived:
    the largest ``msg_ts``, cut to milliseconds.  The result then depends on the
    table alone.  Pass ``now`` to stamp another instant.
    """
    if now is not None:
        return resolve_now(now)
    return F.date_trunc("millisecond", msgs.select(F.max("msg_ts")).scalar())


def stamped_orders(
    spark: SparkSession, data_dir: str, now=None, accept_offsets: bool = True, keep_raw: bool = False
) -> DataFrame:
    """Messages decoded and stamped: the input of every total."""
    msgs = messages(spark, data_dir)
    now_col = run_now(msgs, now)
    return with_event_time(decode_orders(msgs, now_col, keep_raw=keep_raw), now_col, accept_offsets)


def backfill_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped with their own arrival time instead of a run's ``now``."""
    msgs = messages(spark, data_dir)
    own = F.date_trunc("millisecond", F.col("msg_ts"))
    return with_event_time(decode_orders(msgs, own), own)
