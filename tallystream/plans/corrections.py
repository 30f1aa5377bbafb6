"""Corrected totals for windows that late orders belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import ARRIVAL_ORDER, shared_dir, written_once
from tallystream.operators.lateness import closed
from tallystream.operators.ordering import in_order, running_totals
from tallystream.operators.windows import encode_totals, with_window
from tallystream.plans.common import backfill_orders
from tallystream.plans.order_totals import judged_orders

KEY = ["country", "windowStart"]


def late_total_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every total that a window had: as emitted (revision 0), then one more for each late order.

    A revision holds the on-time total plus the late amounts through its order, which
    ``msg_partition`` and ``msg_offset`` name.  Each message's own arrival time is its ``now``.
    """
    judged = with_window(judged_orders(backfill_orders(spark, data_dir)))
    on_time = F.when(~F.col("late"), F.col("amount"))
    windows = judged.groupBy(*KEY).agg(
        F.max("windowEnd").alias("windowEnd"), F.sum(on_time).alias("totalAmount"), F.max("overall_max").alias("_overall")
    )
    emitted = windows.where(F.col("totalAmount").isNotNull() & closed(F.col("windowEnd"), F.col("_overall")))
    none = F.lit(None)
    first = emitted.select(*KEY, "windowEnd", F.lit(0).cast("long").alias("revision"), "totalAmount", none.cast("int").alias("msg_partition"), none.cast("long").alias("msg_offset"))
    late = judged.where("late").select(*KEY, "windowEnd", "amount", *ARRIVAL_ORDER)
    late = running_totals(late, KEY, list(ARRIVAL_ORDER), "amount", windows.select(*KEY, F.col("totalAmount").alias("_start")))
    return first.unionByName(late.select(*KEY, "windowEnd", F.col("running_count").alias("revision"), F.col("running_sum").alias("totalAmount"), "msg_partition", "msg_offset"))


def publish_corrections(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every revision as a total message and return the revisions.

    The folder's files in name order hold each window's revisions one after the other.  Without
    ``output_dir`` a new folder in the shared checkpoint directory is used.
    """
    rows = written_once(late_total_corrections(spark, data_dir), "corrections")
    folder = output_dir or shared_dir(spark, "corrections") + "/messages"
    in_order(encode_totals(rows), *KEY, "revision").select("value").write.mode("errorifexists").text(folder)
    return rows
