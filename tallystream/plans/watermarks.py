"""Watermark diagnostics: the arrival-order trace and what lateness costs.

All are read from one pass of the distributed running maximum over the input
topic in arrival order (``msg_ts``, ``msg_partition``, ``msg_offset``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.config import DELAY_MS, WINDOW_MS
from tallystream.operators.lateness import late_flag
from tallystream.operators.windows import window_start
from tallystream.plans.common import stamped_orders
from tallystream.plans.order_totals import _emitted, judged_orders, on_time_groups

# Candidate watermark delays compared by lateness_by_delay, in seconds.
CANDIDATE_DELAYS_S = [0, 1, 2, 5, 10, 30, 60, 300]


def watermark_trace(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Per message: largest event time before and through it, the watermark and lateness."""
    judged = judged_orders(stamped_orders(spark, data_dir, now))
    return judged.select(
        "msg_partition",
        "msg_offset",
        "event_ms",
        "max_before",
        "max_seen",
        (F.col("max_seen") - F.lit(DELAY_MS)).alias("watermark_ms"),
        "late",
    )


def late_orders(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Every order dropped as late, with the event time that had closed its window."""
    judged = judged_orders(stamped_orders(spark, data_dir, now))
    return judged.where("late").select(
        "msg_partition",
        "msg_offset",
        "country",
        "amount",
        "event_ms",
        window_start(F.col("event_ms")).alias("windowStart"),
        "max_before",
    )


def late_totals_by_window(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Late orders counted and summed per country and window."""
    late = late_orders(spark, data_dir, now)
    return late.groupBy("country", "windowStart").agg(
        F.count(F.lit(1)).alias("lateOrders"), F.sum(F.col("amount")).alias("lateAmount")
    )


def watermark_jumps(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Messages that moved the largest event time seen forward by more than a minute."""
    judged = judged_orders(stamped_orders(spark, data_dir, now), extra=("malformed", "fallback"))
    jump = F.col("max_seen") - F.col("max_before")
    return judged.where(F.col("max_before").isNotNull() & (jump > WINDOW_MS)).select(
        "msg_partition", "msg_offset", jump.alias("jump_ms"), "malformed", "fallback"
    )


def window_emit_times(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """For each emitted window, the message whose event time closed it, and when.

    The largest event time seen never decreases in arrival order, so the
    closing message of window end ``E`` is the first message that lifted it to
    ``E + delay`` or beyond.  Messages that lift it are grouped by the last
    window end they close; each window then takes the first such group at or
    after its own end.  Both sides have one row per minute at most.
    """
    judged = judged_orders(stamped_orders(spark, data_dir, now))
    emitted = _emitted(on_time_groups(judged)).select("country", "windowStart", "windowEnd")

    lifts = judged.where(
        F.col("max_before").isNull() | (F.col("max_seen") > F.col("max_before"))
    ).withColumn("_closes", window_start(F.col("max_seen") - F.lit(DELAY_MS)))
    first_lift = lifts.groupBy("_closes").agg(
        F.min(F.struct("max_seen", "msg_ts", "msg_partition", "msg_offset")).alias("_by")
    )
    ends = emitted.select(F.col("windowEnd").alias("_at")).distinct()
    points = ends.select("_at", F.lit(0).alias("_kind"), F.lit(None).alias("_by")).unionByName(
        first_lift.select(F.col("_closes").alias("_at"), F.lit(1).alias("_kind"), "_by")
    )
    ahead = Window.orderBy("_at", "_kind").rowsBetween(0, Window.unboundedFollowing)
    resolved = (
        points.withColumn("_next", F.first("_by", ignorenulls=True).over(ahead))
        .where(F.col("_kind") == 0)
        .select(F.col("_at").alias("windowEnd"), "_next")
    )
    # A window end sorts before the group whose last closed end it is, so that group counts.
    return emitted.join(resolved, "windowEnd").select(
        "country",
        "windowStart",
        F.col("_next.msg_partition").alias("closed_by_partition"),
        F.col("_next.msg_offset").alias("closed_by_offset"),
        F.col("_next.msg_ts").alias("closed_at"),
        (F.unix_millis(F.col("_next.msg_ts")) - F.col("windowEnd")).alias("emit_delay_ms"),
    )


def lateness_by_delay(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Late orders, late amount and closed windows for each candidate watermark delay."""
    judged = judged_orders(stamped_orders(spark, data_dir, now))
    flags = [
        late_flag(F.col("event_ms"), F.col("max_before"), d * 1000).alias(f"_late{d}")
        for d in CANDIDATE_DELAYS_S
    ]
    rows = judged.select("country", "amount", "event_ms", "overall_max", *flags).withColumn(
        "windowStart", window_start(F.col("event_ms"))
    )
    per_window = rows.groupBy("country", "windowStart").agg(
        F.max("overall_max").alias("_overall"),
        *[F.count(F.when(F.col(f"_late{d}"), 1)).alias(f"_n{d}") for d in CANDIDATE_DELAYS_S],
        *[F.sum(F.when(F.col(f"_late{d}"), F.col("amount"))).alias(f"_a{d}") for d in CANDIDATE_DELAYS_S],
        *[F.count(F.when(~F.col(f"_late{d}"), 1)).alias(f"_k{d}") for d in CANDIDATE_DELAYS_S],
    )
    overall = F.col("_overall")
    end = F.col("windowStart") + F.lit(WINDOW_MS)
    per_window = per_window.select(
        "*",
        *[
            ((F.col(f"_k{d}") > 0) & (end + F.lit(d * 1000) <= overall)).alias(f"_closed{d}")
            for d in CANDIDATE_DELAYS_S
        ],
    )
    summary = per_window.agg(
        *[F.sum(f"_n{d}").alias(f"n{d}") for d in CANDIDATE_DELAYS_S],
        *[F.sum(f"_a{d}").alias(f"a{d}") for d in CANDIDATE_DELAYS_S],
        *[
            F.count(F.when(F.col(f"_closed{d}"), 1)).alias(f"c{d}")
            for d in CANDIDATE_DELAYS_S
        ],
    )
    per_delay = F.array(
        *[
            F.struct(
                F.lit(d).alias("delay_s"),
                F.coalesce(F.col(f"n{d}"), F.lit(0)).cast("bigint").alias("lateOrders"),
                F.coalesce(F.col(f"a{d}"), F.lit(0.0)).alias("lateAmount"),
                F.col(f"c{d}").cast("bigint").alias("closedWindows"),
            )
            for d in CANDIDATE_DELAYS_S
        ]
    )
    return summary.select(F.inline(per_delay))
