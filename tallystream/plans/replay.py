"""Replay jobs over historical order files (the order_lines table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.config import shared_dir, use_utc, written_once
from tallystream.operators import replay as R
from tallystream.operators.ordering import in_order, numbered
from tallystream.operators.running import running_max
from tallystream.sources import kafka
from tallystream.sources.tables import read_order_lines, table_path

REPLAY_ARRIVAL = ("send_time", "file_path", "line_no")


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the replay files, classified as blank, good or bad (with a reason)."""
    use_utc(spark)
    R.allow_duplicate_keys(spark)
    return R.classify_lines(read_order_lines(spark, table_path(data_dir, "order_lines")))


def replay_now(classified: DataFrame, now=None) -> Column:
    """The instant the replay starts from.

    By default the replay starts right after the recorded history: the latest
    source time of any good line.  The result then depends on the files alone.
    """
    if now is not None:
        return R.resolve_now(now)
    latest = R.file_status(classified).select(F.max("t_max"))
    return F.date_trunc("millisecond", latest.scalar())


def jsonl_order_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines with every top-level key kept as JSON text, and an ``ok`` flag."""
    lines = classified_lines(spark, data_dir).where(~F.col("blank"))
    return lines.select(
        "file_path",
        "line_no",
        "ok",
        F.when(F.col("ok"), R.fields_map(F.col("_obj"))).alias("fields"),
    )


def replay_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: blank, bad and good lines, and whether it may be replayed."""
    return R.file_status(classified_lines(spark, data_dir)).select(
        "file_path", "lines", "blank_lines", "bad_lines", "orders", "status"
    )


def replay_line_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that stops its file from being replayed, with the reason."""
    return (
        classified_lines(spark, data_dir)
        .where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "reason", "line")
    )


def _parsed_once(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """The classified lines, written, so that the steps of a replay don't parse them again."""
    lines = classified_lines(spark, data_dir).withColumn("_row", F.monotonically_increasing_id())
    return written_once(lines.select("_row", "file_path", "line_no", "blank", "reason", "source_time", *extra), "lines")


def _scheduled_from(lines: DataFrame, now_col: Column) -> DataFrame:
    orders = R.replayable_orders(lines).select("_row", "file_path", "line_no", "source_time", "t_min")
    return R.rebase(orders, R.replay_anchor(now_col))


def _scheduled(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    lines = _parsed_once(spark, data_dir)
    return _scheduled_from(lines, replay_now(lines, now))


def _restamped(lines: DataFrame, now_col: Column) -> DataFrame:
    """Orders with their send time; the objects stay behind while the times are put in order."""
    times = _scheduled_from(lines, now_col).select("_row", "send_time")
    return lines.join(times, "_row").select(
        "file_path", "line_no", "send_time", R.restamp(F.col("_obj"), F.col("send_time")).alias("value")
    )


def order_replay(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Orders of replayable files restamped onto the new timeline, in file order."""
    lines = _parsed_once(spark, data_dir, "_obj")
    return _restamped(lines, replay_now(lines, now))


class NothingToReplay(ValueError):
    """No file holds an order that may be replayed."""


def _replayed(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """The written rows of ``order_replay``; an error if there are none."""
    result = written_once(order_replay(spark, data_dir, now), "replay")
    if result.isEmpty():
        raise NothingToReplay("no replayable orders: every file is empty or has a bad line")
    return result


def publish_replay(spark: SparkSession, data_dir: str, output_dir: str | None = None, now=None) -> DataFrame:
    """Write the restamped orders as JSON lines, ordered by send time.

    Rows are range-partitioned and sorted on the send time, so part files in
    name order hold consecutive time slices; rejected files are reported by
    ``replay_file_check``.  Raises ``NothingToReplay`` when there is nothing to send.
    Without ``output_dir`` a new folder in the shared checkpoint directory is used.
    Returns the published orders, which are computed once.
    """
    result = _replayed(spark, data_dir, now)
    folder = output_dir or shared_dir(spark, "published") + "/orders"
    in_order(result, *REPLAY_ARRIVAL).select("value").write.mode("errorifexists").text(folder)
    return result


def publish_topic_log(spark: SparkSession, data_dir: str, output_dir: str | None = None, now=None) -> DataFrame:
    """Write the restamped orders of all files as the log of a one-partition topic.

    ``msg_offset`` runs from 0 without gaps in the order of send time, file path and line number;
    the log's files hold it in name order.  Returns the log as read back.  Rejected files are
    reported by ``replay_file_check``.
    """
    log = numbered(_replayed(spark, data_dir, now), list(REPLAY_ARRIVAL), "msg_offset")
    folder = output_dir or shared_dir(spark, "topic-log") + "/messages"
    log = log.select("msg_offset", "send_time", "file_path", "line_no", "value")
    in_order(log, "msg_offset").write.mode("errorifexists").parquet(folder)
    return spark.read.schema(log.schema).parquet(folder)


def publish_replay_kafka(
    spark: SparkSession,
    data_dir: str,
    servers: str = kafka.DEFAULT_SERVERS,
    topic: str = kafka.DEFAULT_INPUT_TOPIC,
    now=None,
    slice_rows: int = 1_000_000,
) -> DataFrame:
    """Publish the restamped orders to a one-partition topic in send order: unkeyed, acks=all, 3 retries.

    A single partition takes one message after another, so slices of the log are sent in turn,
    each by one task that reads ``slice_rows`` messages.
    """
    log = publish_topic_log(spark, data_dir, now=now)
    for start in range(0, log.count(), slice_rows):
        part = log.where(F.col("msg_offset").between(start, start + slice_rows - 1))
        kafka.write_topic(part.coalesce(1).sortWithinPartitions("msg_offset"), servers, topic)
    return log


def replay_schedule(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Per replayed order: source time, rebased time, send time and the hold-back."""
    sched = _scheduled(spark, data_dir, now)
    return sched.select(
        "file_path",
        "line_no",
        "source_time",
        "rebased",
        "send_time",
        (F.unix_micros("send_time") - F.unix_micros("rebased")).alias("held_us"),
    )


def replay_send_rate(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Orders published per minute of the new timeline, and from how many files."""
    sched = _scheduled(spark, data_dir, now)
    return sched.groupBy(F.date_trunc("minute", "send_time").alias("send_minute")).agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("file_path").alias("files")
    )


def replay_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per replayable file: source time range, first time, disorder and span."""
    orders = R.replayable_orders(_parsed_once(spark, data_dir)).select("file_path", "line_no", "source_time")
    micros = orders.withColumn("_src_us", F.unix_micros("source_time"))
    clocked = running_max(micros, "_src_us", ["line_no"], "file_path", "_before_us", "_seen_us")
    return (
        clocked.groupBy("file_path")
        .agg(
            F.min("source_time").alias("t_min"),
            F.max("source_time").alias("t_max"),
            F.min_by("source_time", "line_no").alias("first_time"),
            F.count(F.when(F.col("_src_us") < F.col("_before_us"), 1)).alias("out_of_order"),
        )
        .withColumn(
            "span_s",
            F.floor((F.unix_micros("t_max") - F.unix_micros("t_min")) / F.lit(1_000_000)).cast("bigint"),
        )
    )


def replay_then_totals(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Replay the files, then run the batch order-totals job over what was published."""
    from tallystream.operators.decode import decode_orders
    from tallystream.operators.event_time import with_event_time
    from tallystream.plans.order_totals import emitted_totals

    lines = _parsed_once(spark, data_dir, "_obj")
    now_col = replay_now(lines, now)
    published = _restamped(lines, now_col)
    orders = with_event_time(decode_orders(published, now_col), now_col)
    return emitted_totals(orders, order_cols=REPLAY_ARRIVAL)
