"""The aggregation job as hourly batch runs that continue where the last one ended.

A run reads the messages of its own hour and what earlier runs left: the largest event time so
far and the sums of windows still open.  Both the totals and that state are tables partitioned by
the hour of the run.  A run replaces its own partitions and writes its state last, so one that
failed halfway can be repeated, and a finished one is not run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import ARRIVAL_ORDER, WINDOW_MS, shared_dir, written_once
from tallystream.operators.decode import decode_orders
from tallystream.operators.event_time import with_event_time
from tallystream.operators.lateness import closed, with_arrival_max, with_late
from tallystream.operators.windows import encode_totals, with_window
from tallystream.plans.common import messages
from tallystream.sources.tables import written_so_far

TOTALS = "country string, windowStart bigint, windowEnd bigint, totalAmount double, value string, run_hour timestamp"
# A row without a window holds the clock alone, which may have moved without leaving a window open.
STATE = "country string, windowStart bigint, totalAmount double, clock bigint, run_hour timestamp"


def _replace_hour(df: DataFrame, hour: dt.datetime, path: str) -> None:
    rows = df.withColumn("run_hour", F.timestamp_seconds(F.lit(int(hour.timestamp()))))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_hour").parquet(path)


def run_hour(spark: SparkSession, data_dir: str, root: str, hour: dt.datetime) -> None:
    """Total the messages that arrived in the hour from ``hour`` (with time zone) on."""
    begin = int(hour.timestamp())
    msgs = messages(spark, data_dir).where((F.col("msg_ts") >= F.timestamp_seconds(F.lit(begin))) & (F.col("msg_ts") < F.timestamp_seconds(F.lit(begin + 3600))))
    own = F.date_trunc("millisecond", "msg_ts")
    orders = with_event_time(decode_orders(msgs, own), own).select(*ARRIVAL_ORDER, "country", "amount", "event_ms")

    state = written_so_far(spark, root + "/state", STATE)
    last = state.where(F.col("run_hour") < F.timestamp_seconds(F.lit(begin))).select(F.max("run_hour")).first()[0]
    left = state.where(F.col("run_hour") == F.lit(last)) if last else state.limit(0)
    clock = left.select(F.max("clock")).first()[0]

    # greatest() passes over nulls, as before the first message of all.
    seen = F.lit(clock).cast("bigint")
    judged = with_arrival_max(orders).withColumn("max_before", F.greatest("max_before", seen))
    kept = with_window(with_late(judged).withColumn("clock", F.greatest("overall_max", seen)))
    sums = kept.groupBy("country", "windowStart").agg(F.sum(F.when(~F.col("late"), F.col("amount"))).alias("totalAmount"), F.max("clock").alias("clock"))
    both = sums.unionByName(left.where("windowStart is not null").select("country", "windowStart", "totalAmount", "clock"))
    sums = both.groupBy("country", "windowStart").agg(F.sum("totalAmount").alias("totalAmount"), F.max("clock").alias("clock"))
    sums = written_once(sums, "hour")
    now = sums.select(F.max("clock")).first()[0]

    done = closed(F.col("windowStart") + WINDOW_MS, F.lit(now).cast("bigint"))
    counted = sums.where(F.col("totalAmount").isNotNull())
    totals = counted.where(done).select("country", "windowStart", (F.col("windowStart") + WINDOW_MS).alias("windowEnd"), "totalAmount")
    _replace_hour(encode_totals(totals), hour, root + "/totals")
    still_open = counted.where(~done).select("country", "windowStart", "totalAmount", F.lit(now).cast("bigint").alias("clock"))
    alone = spark.range(1).select(F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("double"), F.lit(now).cast("bigint"))
    _replace_hour(still_open.union(alone), hour, root + "/state")


def continued_batch_totals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run every hour with messages that has not been run yet, in turn; return all totals emitted under ``root``.

    Each message's own arrival time is its ``now``.  A window still open after the last run waits
    for the next.  Without ``root`` a new folder in the shared checkpoint directory is used.
    """
    root = root or shared_dir(spark, "continued")
    hours = messages(spark, data_dir).select(F.unix_seconds(F.date_trunc("hour", "msg_ts")).alias("h")).distinct()
    last = written_so_far(spark, root + "/state", STATE).select(F.unix_seconds(F.max("run_hour"))).first()[0]
    for row in sorted(hours.where(F.col("h") > last).collect() if last is not None else hours.collect()):
        run_hour(spark, data_dir, root, dt.datetime.fromtimestamp(row.h, dt.timezone.utc))
    return written_so_far(spark, root + "/totals", TOTALS).select("run_hour", "country", "windowStart", "windowEnd", "totalAmount")
