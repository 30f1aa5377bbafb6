"""The keyed table of latest totals and its merge laws."""

import datetime as dt

from tallystream import schemas
from tallystream.operators.upsert import applied_offsets, latest_per_key, merge_latest
from tallystream.operators.windows import decode_totals

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def total_messages(spark, items):
    rows = [
        (0, off, T0 + dt.timedelta(seconds=off), f'{{"country":"{c}","windowStart":{ws},"windowEnd":{ws + 60000},"totalAmount":{a}}}')
        for off, (c, ws, a) in enumerate(items)
    ]
    return decode_totals(spark.createDataFrame(rows, schemas.TOTAL_MESSAGE))


ITEMS = [("DE", 0, 1.0), ("US", 0, 2.0), ("DE", 0, 3.0), ("US", 60000, 4.0), ("DE", 0, 3.0)]


def as_set(df):
    return sorted((r.country, r.windowStart, r.totalAmount, r.emissions) for r in df.collect())


def test_latest_wins(spark):
    got = as_set(latest_per_key(total_messages(spark, ITEMS)))
    assert got == [("DE", 0, 3.0, 3), ("US", 0, 2.0, 1), ("US", 60000, 4.0, 1)]


def test_merge_in_parts_and_again(spark):
    msgs = total_messages(spark, ITEMS)
    whole = as_set(latest_per_key(msgs))
    empty_table = latest_per_key(msgs.limit(0))
    empty_offsets = applied_offsets(msgs.limit(0))
    first = msgs.where("msg_offset < 2")
    rest = msgs.where("msg_offset >= 2")
    t1, o1 = merge_latest(empty_table, empty_offsets, first)
    t2, o2 = merge_latest(t1, o1, rest)
    assert as_set(t2) == whole
    t3, _ = merge_latest(t2, o2, msgs)
    assert as_set(t3) == whole
