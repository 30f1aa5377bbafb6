"""Windows, lateness and closing on the nine-row arrival sequence."""

import datetime as dt
import json

import pytest

from helpers import at, messages, order, write_table
from tallystream.operators.windows import decode_totals, encode_totals
from tallystream.plans import order_totals as OT
from tallystream.plans import watermarks as WM

NOW = "2026-03-02T12:00:00Z"
W0, W1 = 1749376800000, 1749376860000

# (country, minute, second, amount) in arrival order.
SEQUENCE = [
    ("US", 0, 10, 10.0),
    ("DE", 0, 20, 5.0),
    ("US", 1, 4.999, 1.0),
    ("US", 0, 30, 2.5),
    ("DE", 1, 5, 4.0),
    ("US", 0, 59.999, 100.0),
    ("US", 0, 40, 200.0),
    ("US", 1, 0, 8.0),
    ("FR", 2, 5, 7.0),
]


@pytest.fixture()
def seq_dir(spark, scratch):
    values = [order(c, at(m, s), a, f"o{i}") for i, (c, m, s, a) in enumerate(SEQUENCE)]
    write_table(messages(spark, values), scratch, "order_messages")
    return scratch


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_emitted_totals(spark, seq_dir):
    got = rows(OT.order_totals_batch(spark, seq_dir, NOW), "country", "windowStart", "windowEnd", "totalAmount")
    assert got == [("DE", W0, W1, 5.0), ("DE", W1, W1 + 60000, 4.0), ("US", W0, W1, 12.5), ("US", W1, W1 + 60000, 9.0)]


def test_value_text_round_trips(spark, seq_dir):
    df = OT.order_totals_batch(spark, seq_dir, NOW)
    for r in df.collect():
        assert json.loads(r.value) == {
            "country": r.country, "windowStart": r.windowStart, "windowEnd": r.windowEnd, "totalAmount": r.totalAmount,
        }
        assert r.value.startswith('{"country":')


def test_all_minute_totals_and_closed(spark, seq_dir):
    allw = rows(OT.country_minute_totals(spark, seq_dir, NOW), "country", "windowStart", "totalAmount")
    assert ("US", W0, 312.5) in allw and ("FR", W1 + 60000, 7.0) in allw
    closed = rows(OT.closed_window_totals(spark, seq_dir, NOW), "country", "windowStart")
    assert ("FR", W1 + 60000) not in closed and len(closed) == 4


def test_open_windows_and_late(spark, seq_dir):
    assert rows(OT.open_windows_at_end(spark, seq_dir, NOW), "country", "pendingAmount") == [("FR", 7.0)]
    late = rows(WM.late_orders(spark, seq_dir, NOW), "msg_offset", "amount")
    assert late == [(5, 100.0), (6, 200.0)]
    totals = rows(WM.late_totals_by_window(spark, seq_dir, NOW), "country", "lateOrders", "lateAmount")
    assert totals == [("US", 2, 300.0)]


def test_trace_and_emit_times(spark, seq_dir):
    trace = rows(WM.watermark_trace(spark, seq_dir, NOW), "msg_offset", "max_before", "late")
    assert trace[0] == (0, None, False)
    assert trace[3][1:] == (W0 + 64999, False)
    emit = rows(WM.window_emit_times(spark, seq_dir, NOW), "country", "windowStart", "closed_by_offset")
    assert emit == [("DE", W0, 4), ("DE", W1, 8), ("US", W0, 4), ("US", W1, 8)]


def test_first_order(spark, seq_dir):
    got = rows(OT.window_first_order(spark, seq_dir, NOW), "country", "windowStart", "first_order_id")
    assert got == [("DE", W0, "o1"), ("DE", W1, "o4"), ("US", W0, "o0"), ("US", W1, "o2")]


def test_lateness_by_delay_monotone(spark, seq_dir):
    got = rows(WM.lateness_by_delay(spark, seq_dir, NOW), "delay_s", "lateOrders")
    counts = [n for _, n in got]
    assert counts == sorted(counts, reverse=True)
    assert dict(got)[5] == 2


def test_bad_timestamp_moves_watermark(spark, scratch):
    # A fallback row carries "now", which closes every earlier window.
    values = [order("US", at(0, 10), 10.0), order("US", "bad", 1.0), order("US", at(0, 20), 2.0)]
    write_table(messages(spark, values), scratch, "order_messages")
    got = rows(OT.order_totals_batch(spark, scratch, NOW), "country", "windowStart", "totalAmount")
    assert got == [("US", W0, 10.0)]


def test_backfill_uses_arrival_time(spark, scratch):
    start = dt.datetime(2025, 6, 8, 10, 0, 0)
    # "garbage" is a broken message made up for the test.
    values = [order("US", at(0, 10), 10.0), "garbage", order("US", at(0, 20), 2.0), order("DE", at(3, 0), 1.0)]
    write_table(messages(spark, values, start=start, step_ms=20_000), scratch, "order_messages")
    got = rows(OT.backfill_window_totals(spark, scratch), "country", "windowStart", "totalAmount")
    assert ("US", W0, 12.0) in got and ("UNKNOWN", W0, 0.0) in got


def test_totals_codec(spark):
    df = spark.createDataFrame([("FR", 1000, 2000, 123.45)], "country string, windowStart long, windowEnd long, totalAmount double")
    text = encode_totals(df).first().value
    assert text == '{"country":"FR","windowStart":1000,"windowEnd":2000,"totalAmount":123.45}'
    back = decode_totals(spark.createDataFrame([(text,)], "value string")).first()
    assert (back.country, back.windowStart, back.windowEnd, back.totalAmount, back.malformed) == ("FR", 1000, 2000, 123.45, False)


@pytest.mark.parametrize(
    "text, ok",
    [
        ('{"country":"DE","windowStart":1,"windowEnd":2,"totalAmount":1.23456789E7}', True),
        ('{"country":"DE","windowStart":1,"windowEnd":2,"totalAmount":5}', True),
        ('{"country":"DE","windowStart":1.5,"windowEnd":2,"totalAmount":5}', False),
        ('{"country":"DE","windowStart":1,"windowEnd":2}', False),
        ('{"country":null,"windowStart":1,"windowEnd":2,"totalAmount":5}', False),
        ('{"country":"DE","windowStart":1,"windowEnd":2,"totalAmount":"5"}', False),
        ('{"country":"DE","windowStart":1,"windowEnd":2,"tot', False),
        (None, False),
    ],
)
def test_decode_totals_cases(spark, text, ok):
    r = decode_totals(spark.createDataFrame([(text,)], "value string")).first()
    assert r.malformed is (not ok)
    if not ok:
        assert r.country is None and r.totalAmount is None
