"""Streaming jobs over folders of message files, with controlled micro-batches."""

import os

from helpers import at, messages
from tallystream.streaming import totals_upsert as TU
from tallystream import schemas

NOW = "2026-03-02T12:00:00Z"
W0, W1 = 1749376800000, 1749376860000
SEQUENCE = [
    ("US", 0, 10, 10.0), ("DE", 0, 20, 5.0), ("US", 1, 4.999, 1.0), ("US", 0, 30, 2.5), ("DE", 1, 5, 4.0),
    ("US", 0, 59.999, 100.0), ("US", 0, 40, 200.0), ("US", 1, 0, 8.0), ("FR", 2, 5, 7.0),
]


def feed_one_by_one(spark, scratch, values, start_query):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    q = None
    for i, v in enumerate(values):
        row = messages(spark, values).where(f"msg_offset = {i}")
        row.coalesce(1).write.mode("append").parquet(src)
        if q is None:
            q = start_query(src)
        q.processAllAvailable()
    return q


def test_retried_batch_is_merged_once(spark, scratch):
    import datetime as dt

    text = '{"country":"DE","windowStart":0,"windowEnd":60000,"totalAmount":1.0}'
    message = spark.createDataFrame([(0, 0, dt.datetime(2026, 3, 2, 8, 0, 0), text)], schemas.TOTAL_MESSAGE)
    root = os.path.join(scratch, "table")
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", "made-up-query")
    emissions = []
    for batch in (0, 0, 1):
        TU._merge_into(root)(message, batch)
        emissions += [(r.country, r.totalAmount, r.emissions) for r in TU.read_table(spark, root).collect()]
    spark.sparkContext.setLocalProperty("sql.streaming.queryId", None)
    assert emissions == [("DE", 1.0, 1), ("DE", 1.0, 1), ("DE", 1.0, 2)]
