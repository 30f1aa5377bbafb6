"""Building small message tables for tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from tallystream import schemas

BASE = dt.datetime(2025, 6, 8, 10, 0, 0)


def at(minute: int, second: float) -> str:
    t = BASE + dt.timedelta(minutes=minute, seconds=second)
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def order(country, ts, amount, order_id="o"):
    return json.dumps({"order_id": order_id, "timestamp": ts, "country": country, "amount": amount})


def messages(spark, values, start=None, step_ms=1000):
    """A message table with the given values in arrival order, one partition."""
    start = start or dt.datetime(2025, 6, 8, 10, 0, 0)
    rows = [
        (0, i, start + dt.timedelta(milliseconds=i * step_ms), None, v) for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.ORDER_MESSAGE)


def write_table(df, folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    df.write.mode("overwrite").parquet(path)
    return path
