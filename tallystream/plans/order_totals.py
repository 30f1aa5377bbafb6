"""The order-totals job in batch form, and its variants.

All totals are per exact country string and epoch-aligned tumbling window.
The per-record lateness rule and the closing rule follow the streaming job:
a window closes when the largest event time seen reaches its end plus the
5-second delay; a message is late when its window had closed before it arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import ARRIVAL_ORDER, DELAY_MS, WINDOW_MS, shared_dir, written_once
from tallystream.operators.decode import decode_orders
from tallystream.operators.lateness import closed, with_arrival_max, with_late
from tallystream.operators.windows import encode_totals, window_totals, with_window
from tallystream.plans.common import backfill_orders, messages, stamped_orders

TOTAL_COLUMNS = ["country", "windowStart", "windowEnd", "totalAmount"]


def _totals_with_max(df: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Totals plus each group's largest event time, from which the overall maximum follows."""
    return (
        with_window(df, size_ms)
        .groupBy("country", "windowStart")
        .agg(
            F.sum(F.col("amount")).alias("totalAmount"),
            F.max("event_ms").alias("_gmax"),
            # Computed in the aggregate, so filters on it stay above the grouping.
            F.max("windowEnd").alias("windowEnd"),
        )
    )


def country_minute_totals(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Totals per country and minute over every message, with no lateness rule."""
    return window_totals(stamped_orders(spark, data_dir, now)).select(*TOTAL_COLUMNS)


def country_hour_totals(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The minute job with one-hour windows."""
    return window_totals(stamped_orders(spark, data_dir, now), size_ms=3_600_000).select(*TOTAL_COLUMNS)


def closed_window_totals(spark: SparkSession, data_dir: str, now=None, delay_ms: int = DELAY_MS) -> DataFrame:
    """Minute totals of windows the watermark has closed by the end of the input."""
    totals = written_once(_totals_with_max(stamped_orders(spark, data_dir, now)), "minute-totals")
    overall = totals.select(F.max("_gmax")).scalar()
    return totals.where(closed(F.col("windowEnd"), overall, delay_ms)).select(*TOTAL_COLUMNS)


JUDGED_COLUMNS = ["country", "amount", "event_ms"]


def judged_orders(
    orders: DataFrame, delay_ms: int = DELAY_MS, extra: tuple = (), order_cols=ARRIVAL_ORDER
) -> DataFrame:
    """Orders with ``max_before``, ``max_seen`` and ``late`` in arrival order.

    Only the arrival key, the fields the totals need and ``extra`` columns cross
    the range shuffle; the message text stays behind.
    """
    keep = [*order_cols, *JUDGED_COLUMNS]
    slim = orders.select(*keep, *[c for c in extra if c not in keep])
    return with_late(with_arrival_max(slim, order_cols), delay_ms)


def _on_time_with_max(
    orders: DataFrame, delay_ms: int = DELAY_MS, order_cols=ARRIVAL_ORDER, size_ms: int = WINDOW_MS
) -> DataFrame:
    slim = orders.select(*order_cols, *JUDGED_COLUMNS)
    return on_time_groups(with_late(with_arrival_max(slim, order_cols), delay_ms, size_ms), size_ms)


def on_time_groups(judged: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """On-time totals per country and window of ``judged`` orders, with what tells whether it closed."""
    # The overall maximum comes from every message, late ones included.
    kept = judged.withColumn("_kept_amount", F.when(~F.col("late"), F.col("amount")))
    return (
        with_window(kept, size_ms)
        .groupBy("country", "windowStart")
        .agg(
            F.sum(F.col("_kept_amount")).alias("totalAmount"),
            F.count("_kept_amount").alias("_kept"),
            F.max("event_ms").alias("_gmax"),
            F.max("overall_max").alias("_overall"),
            # Computed in the aggregate, so filters on it stay above the grouping.
            F.max("windowEnd").alias("windowEnd"),
        )
    )


def _kept_count_expr():
    return F.col("_kept") > 0


def on_time_window_totals(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Minute totals leaving out each order that arrived after its window had closed."""
    groups = _on_time_with_max(stamped_orders(spark, data_dir, now))
    return groups.where(_kept_count_expr()).select(*TOTAL_COLUMNS)


def _emitted(groups: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    # Every group carries the overall maximum from the arrival-order pass.
    return groups.where(_kept_count_expr() & closed(F.col("windowEnd"), F.col("_overall"), delay_ms))


def emitted_totals(
    orders: DataFrame, delay_ms: int = DELAY_MS, order_cols=ARRIVAL_ORDER, size_ms: int = WINDOW_MS
) -> DataFrame:
    """What the job emits for ``orders``: on-time totals of closed windows, with message text.

    ``order_cols`` name the arrival order of ``orders``.
    """
    groups = _on_time_with_max(orders, delay_ms, order_cols, size_ms)
    return encode_totals(_emitted(groups, delay_ms).select(*TOTAL_COLUMNS))


def order_totals_batch(
    spark: SparkSession, data_dir: str, now=None, size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS
) -> DataFrame:
    """The aggregation job as one batch run, ending in output messages.

    Settings: ``data_dir`` (input), ``now``, the window size and the watermark delay.
    """
    return emitted_totals(stamped_orders(spark, data_dir, now), delay_ms, size_ms=size_ms)


def _sent(totals: DataFrame, output_dir: str | None) -> DataFrame:
    """Write the messages of ``totals`` as JSON lines and return them as read from there."""
    spark = totals.sparkSession
    folder = output_dir or shared_dir(spark, "totals") + "/messages"
    totals.select("value").write.mode("errorifexists").text(folder)
    fields = F.from_json("value", "country string, windowStart bigint, windowEnd bigint, totalAmount double")
    return spark.read.text(folder).select(fields.alias("_t"), "value").select("_t.*", "value")


def run_order_totals_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, now=None,
    size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
) -> DataFrame:
    """Run the batch job, write its messages as a JSON-lines folder and return what was written.

    Without ``output_dir`` a new folder in the shared checkpoint directory is used.
    """
    return _sent(order_totals_batch(spark, data_dir, now, size_ms, delay_ms), output_dir)


def backfill_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job for backfills: each message's own arrival time stands in for now."""
    return emitted_totals(backfill_orders(spark, data_dir))


def run_backfill(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the backfill, write its messages as ``run_order_totals_batch`` does and return them."""
    return _sent(backfill_window_totals(spark, data_dir), output_dir)


def open_windows_at_end(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Windows still open when the input ends, with the totals the job never emits."""
    groups = _on_time_with_max(stamped_orders(spark, data_dir, now))
    return groups.where(_kept_count_expr() & ~closed(F.col("windowEnd"), F.col("_overall"))).select(
        "country", "windowStart", "windowEnd", F.col("totalAmount").alias("pendingAmount")
    )


def window_first_order(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """For each emitted window, the order id and timestamp text of its first counted order."""
    judged = judged_orders(stamped_orders(spark, data_dir, now), extra=("order_id", "timestamp"))
    arrival = F.struct("msg_ts", "msg_partition", "msg_offset")
    kept = judged.withColumn("_kept_amount", F.when(~F.col("late"), F.col("amount")))
    groups = (
        with_window(kept)
        .groupBy("country", "windowStart")
        .agg(
            F.sum(F.col("_kept_amount")).alias("totalAmount"),
            F.count("_kept_amount").alias("_kept"),
            F.max("event_ms").alias("_gmax"),
            F.max("overall_max").alias("_overall"),
            F.min_by(
                F.struct("order_id", "timestamp"),
                F.when(~F.col("late"), arrival),
            ).alias("_first"),
            F.max("windowEnd").alias("windowEnd"),
        )
    )
    return _emitted(groups).select(
        "country",
        "windowStart",
        F.col("_first.order_id").alias("first_order_id"),
        F.col("_first.timestamp").alias("first_timestamp"),
        "totalAmount",
    )


def arrival_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per country in minute windows of broker time, ignoring the timestamp field."""
    msgs = messages(spark, data_dir)
    orders = decode_orders(msgs, F.date_trunc("millisecond", F.col("msg_ts")))
    return window_totals(
        orders.withColumn("arrival_ms", F.unix_millis("msg_ts")), ms_col="arrival_ms"
    ).select(*TOTAL_COLUMNS)


def deduplicated_minute_totals(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Minute totals counting a message text repeated by producer retries once.

    Identical texts decode identically under one ``now``, so keeping one row per
    distinct text equals keeping its first arrival.  Texts are keyed by their
    SHA-256 digest, which keeps multi-kilobyte texts out of the shuffle key.
    Null messages are never merged.
    """
    orders = stamped_orders(spark, data_dir, now)
    digest = F.unhex(F.sha2(F.col("value"), 256))
    keyed = orders.withColumn("_digest", digest).withColumn(
        "_window", F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(WINDOW_MS))
    )
    texts = (
        keyed.where(F.col("value").isNotNull())
        .groupBy("_digest")
        .agg(F.first("country").alias("country"), F.first("amount").alias("amount"),
             F.first("event_ms").alias("event_ms"))
    )
    nulls = keyed.where(F.col("value").isNull()).select("country", "amount", "event_ms")
    return window_totals(texts.select("country", "amount", "event_ms").unionByName(nulls)).select(
        *TOTAL_COLUMNS
    )
