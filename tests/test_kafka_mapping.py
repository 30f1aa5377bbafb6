"""Kafka topics map onto the message tables' columns; the connector itself is not needed here."""

import datetime as dt

from tallystream.operators.decode import decode_orders
from tallystream.sources import kafka


def test_reader_and_writer_options():
    assert kafka.reader_options("b:9092", "orders") == {
        "kafka.bootstrap.servers": "b:9092",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    w = kafka.writer_options("b:9092", "processed-orders")
    assert w["topic"] == "processed-orders" and w["kafka.acks"] == "all" and w["kafka.retries"] == "3"


def test_topic_rows_become_messages(spark):
    # A frame shaped like the connector's output: binary key and value.
    rows = [(None, b'{"order_id":"1","country":"US","amount":2}', "orders", 0, 7, dt.datetime(2026, 3, 2, 8, 0), 0)]
    raw = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    msgs = kafka._as_messages(raw)
    assert msgs.columns == ["msg_partition", "msg_offset", "msg_ts", "msg_key", "value"]
    r = decode_orders(msgs, "2026-03-02T12:00:00Z").first()
    assert (r.msg_partition, r.msg_offset, r.country, r.amount, r.malformed) == (0, 7, "US", 2.0, False)
