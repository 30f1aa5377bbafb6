"""What live runs of the aggregation job emitted, told from the topic and the log of runs.

The model of a run:

* It reads its partition from the first message on.  What had arrived before the start is read at
  the start, everything else on arrival, until the run stops.
* That moment of reading is the event time of malformed messages and of orders without a usable
  timestamp.  Only timestamps that end in ``Z`` are usable.
* The watermark moves by the wall clock, every 200 ms from the start on, to five seconds behind the
  largest event time read so far.  An order is late if the last move before it closed its window.
* A window is emitted at the first move that closes it.  A stop loses all windows still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import written_once
from tallystream.operators.decode import decode_orders
from tallystream.operators.event_time import with_event_time
from tallystream.operators.lateness import closed, late_flag
from tallystream.operators.running import running_max
from tallystream.operators.windows import encode_totals, with_window
from tallystream.plans.common import messages
from tallystream.sources.tables import read_job_runs, table_path

WATERMARK_INTERVAL_MS = 200


def live_run_totals(spark: SparkSession, data_dir: str, interval_ms: int = WATERMARK_INTERVAL_MS) -> DataFrame:
    """The totals that each run in ``job_runs`` emitted, with their message text."""
    msgs = messages(spark, data_dir)
    own = F.date_trunc("millisecond", "msg_ts")
    orders = with_event_time(decode_orders(msgs, own), own, accept_offsets=False)
    stamped = F.when(~F.col("malformed") & ~F.col("fallback"), F.col("event_ms"))
    orders = orders.select("msg_partition", "msg_ts", "country", "amount", stamped.alias("stamped_ms"))

    runs = read_job_runs(spark, table_path(data_dir, "job_runs"))
    read = orders.join(runs, "msg_partition").where(F.col("stopped_at").isNull() | (F.greatest("msg_ts", "started_at") < F.col("stopped_at")))
    read_ms, start_ms = F.unix_millis(F.greatest("msg_ts", "started_at")), F.unix_millis("started_at")
    read = written_once(
        read.select(
            "run_id", "country", "amount",
            F.coalesce("stamped_ms", read_ms).alias("event_ms"),
            F.floor((read_ms - start_ms) / interval_ms).alias("tick"),  # moves of the watermark before the order was read
            F.floor((F.unix_millis("stopped_at") - start_ms) / interval_ms).alias("ticks"),
        ),
        "live",
    )
    # One row for each interval with orders.  The backlog lies before the first move, so none of it is late.
    ticks = read.groupBy("run_id", "tick").agg(F.max("event_ms").alias("event_ms"), F.max("ticks").alias("ticks"))
    seen = running_max(ticks.select("run_id", "tick", "event_ms"), "event_ms", ["tick"], "run_id")
    later = read.where("tick > 0").join(seen.select("run_id", "tick", "max_before"), ["run_id", "tick"])
    on_time = later.where(~late_flag(F.col("event_ms"), F.col("max_before"))).select("run_id", "country", "amount", "event_ms")
    counted = with_window(on_time.union(read.where("tick = 0").select("run_id", "country", "amount", "event_ms")))
    sums = counted.groupBy("run_id", "country", "windowStart").agg(F.sum("amount").alias("totalAmount"), F.max("windowEnd").alias("windowEnd"))

    # The last move before the stop saw the orders of the intervals before it.
    clocks = ticks.where(F.col("ticks").isNull() | (F.col("tick") < F.col("ticks"))).groupBy("run_id").agg(F.max("event_ms").alias("_clock"))
    emitted = sums.join(clocks, "run_id").where(closed(F.col("windowEnd"), F.col("_clock")))
    return encode_totals(emitted).select("run_id", "country", "windowStart", "windowEnd", "totalAmount", "value")
