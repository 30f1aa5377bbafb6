"""The order-totals job as a continuous Structured Streaming query.

Messages -> decode (sentinels for malformed text) -> event time (fallback to the
run's ``now``) -> 5-second watermark -> one-minute tumbling totals per exact
country -> compact JSON, appended once per window when the watermark passes its
end.  State lives in the checkpoint, so a restart resumes without loss or
repeats; the file sink is exactly-once, a Kafka sink at-least-once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallystream.config import use_utc
from tallystream.operators.decode import decode_orders
from tallystream.operators.event_time import with_event_time
from tallystream.operators.windows import encode_totals, stream_window_totals
from tallystream.sources import kafka

DECODED_COLUMNS = [
    "msg_partition", "msg_offset", "order_id", "timestamp", "country", "amount",
    "malformed", "event_ms", "fallback",
]


def run_start_now():
    """A run's ``now``: its start time, fixed for every micro-batch of the run."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def order_totals(messages: DataFrame, now, size: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """Closed-window totals of a message stream, with their message text in ``value``."""
    orders = with_event_time(decode_orders(messages, now), now)
    return encode_totals(stream_window_totals(orders, size, delay))


def decoded_orders(messages: DataFrame, now) -> DataFrame:
    """Decoded and stamped orders of a message stream; sentinels are kept."""
    return with_event_time(decode_orders(messages, now), now).select(*DECODED_COLUMNS)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_order_totals_to_folder(
    spark: SparkSession,
    messages: DataFrame,
    output_dir: str,
    checkpoint: str,
    now=None,
    size: str = "1 minute",
    delay: str = "5 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Append each closed window, with its message text, to a Parquet folder."""
    use_utc(spark)
    now = now if now is not None else run_start_now()
    out = order_totals(messages, now, size, delay)
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(output_dir)


def start_order_totals_kafka(
    spark: SparkSession,
    checkpoint: str,
    servers: str = kafka.DEFAULT_SERVERS,
    input_topic: str = kafka.DEFAULT_INPUT_TOPIC,
    output_topic: str = kafka.DEFAULT_OUTPUT_TOPIC,
    now=None,
    size: str = "1 minute",
    delay: str = "5 seconds",
) -> StreamingQuery:
    """The deployed form: read the input topic from the earliest offset, write the output topic."""
    use_utc(spark)
    now = now if now is not None else run_start_now()
    out = order_totals(kafka.stream_topic(spark, servers, input_topic), now, size, delay).select("value")
    return (
        out.writeStream.format("kafka")
        .options(**kafka.writer_options(servers, output_topic))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def start_decoded_orders(
    spark: SparkSession,
    messages: DataFrame,
    output_dir: str,
    checkpoint: str,
    now=None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append every message, decoded and stamped, to a Parquet table, exactly once."""
    use_utc(spark)
    now = now if now is not None else run_start_now()
    out = decoded_orders(messages, now)
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(output_dir)
