"""Job constants and session helpers shared by every operator."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tumbling window size and watermark delay of the order-totals job.
WINDOW_MS = 60_000
DELAY_MS = 5_000

# The order that stands in for a message that cannot be decoded.
SENTINEL_ORDER_ID = "ERROR"
UNKNOWN_COUNTRY = "UNKNOWN"

# Arrival order of messages on the input topic.
ARRIVAL_ORDER = ("msg_ts", "msg_partition", "msg_offset")


def use_utc(spark: SparkSession) -> None:
    """All times are UTC: timestamp text and window bounds are formatted in the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def resolve_now(now=None) -> Column:
    """Turn the caller's notion of "now" into a TIMESTAMP column cut to whole milliseconds.

    ``now`` may be None (the query's start time), a Column, a datetime, an ISO-8601
    string or epoch milliseconds.
    """
    if now is None:
        col = F.current_timestamp()
    elif isinstance(now, Column):
        col = now
    elif isinstance(now, _dt.datetime):
        if now.tzinfo is None:
            now = now.replace(tzinfo=_dt.timezone.utc)
        micros = int(now.timestamp()) * 1_000_000 + now.microsecond
        col = F.timestamp_micros(F.lit(micros))
    elif isinstance(now, (int,)):
        col = F.timestamp_millis(F.lit(int(now)))
    elif isinstance(now, str):
        parsed = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
        return resolve_now(parsed)
    else:
        raise TypeError(f"unsupported now: {now!r}")
    return F.date_trunc("millisecond", col)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    ``spark.checkpoint.dir`` names storage every executor can reach; a new
    sub-folder per call keeps runs apart.  Without the setting a local session
    gets a temporary folder; on a cluster its absence is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    if base:
        return base.rstrip("/") + "/" + name
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix=name + "-")


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and return what was written.

    Every later read sees the same rows, also after the loss of an executor.
    """
    path = shared_dir(df.sparkSession, purpose) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
