"""Kafka topics as message tables.

The connector package (``org.apache.spark:spark-sql-kafka-0-10``) must be on the
cluster's classpath.  Both readers yield the columns of the message tables, so
every operator runs unchanged on a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SERVERS = "localhost:9092"
DEFAULT_INPUT_TOPIC = "orders"
DEFAULT_OUTPUT_TOPIC = "processed-orders"


def _as_messages(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def reader_options(servers: str, topic: str) -> dict[str, str]:
    """Subscribe to one topic from its earliest offset."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }


def writer_options(servers: str, topic: str) -> dict[str, str]:
    """Unkeyed messages, acknowledged by all replicas, retried three times."""
    return {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "3",
    }


def read_topic(spark: SparkSession, servers: str = DEFAULT_SERVERS, topic: str = DEFAULT_INPUT_TOPIC) -> DataFrame:
    """The whole topic as a batch table."""
    opts = reader_options(servers, topic)
    opts["endingOffsets"] = "latest"
    return _as_messages(spark.read.format("kafka").options(**opts).load())


def stream_topic(spark: SparkSession, servers: str = DEFAULT_SERVERS, topic: str = DEFAULT_INPUT_TOPIC) -> DataFrame:
    """The topic as an unbounded stream, from the earliest offset."""
    return _as_messages(spark.readStream.format("kafka").options(**reader_options(servers, topic)).load())


def write_topic(df: DataFrame, servers: str = DEFAULT_SERVERS, topic: str = DEFAULT_OUTPUT_TOPIC) -> None:
    """Publish the ``value`` column as unkeyed messages (batch)."""
    df.select(F.col("value").cast("string")).write.format("kafka").options(
        **writer_options(servers, topic)
    ).save()
