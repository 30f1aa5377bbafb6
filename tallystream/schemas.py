"""Declared schemas.  Input schemas are fixed, never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A message on the input topic (order_messages).
ORDER_MESSAGE = StructType(
    [
        StructField("msg_partition", IntegerType(), False),
        StructField("msg_offset", LongType(), False),
        StructField("msg_ts", TimestampType(), False),
        StructField("msg_key", StringType(), True),
        StructField("value", StringType(), True),
    ]
)

# A message on the output topic (total_messages).
TOTAL_MESSAGE = StructType(
    [
        StructField("msg_partition", IntegerType(), False),
        StructField("msg_offset", LongType(), False),
        StructField("msg_ts", TimestampType(), False),
        StructField("value", StringType(), True),
    ]
)

# One text line of a JSON-lines replay file (order_lines).
ORDER_LINE = StructType(
    [
        StructField("file_path", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), True),
    ]
)

# One run of the aggregation job (job_runs).
JOB_RUN = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("msg_partition", IntegerType(), False),
        StructField("started_at", TimestampType(), False),
        StructField("stopped_at", TimestampType(), True),
    ]
)

# The decoded order: wire names are snake_case.
ORDER = StructType(
    [
        StructField("order_id", StringType(), True),
        StructField("timestamp", StringType(), True),
        StructField("country", StringType(), True),
        StructField("amount", DoubleType(), True),
    ]
)

# One emitted total: wire names are camelCase.
AGGREGATE = StructType(
    [
        StructField("country", StringType(), True),
        StructField("windowStart", LongType(), True),
        StructField("windowEnd", LongType(), True),
        StructField("totalAmount", DoubleType(), True),
    ]
)

DECODED_ORDER = StructType(ORDER.fields + [StructField("malformed", BooleanType(), False)])
