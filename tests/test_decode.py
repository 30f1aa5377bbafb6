"""Decoding order messages: the wire format and the malformed-message rules."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import messages
from tallystream.operators.decode import decode_orders, encode_orders
from tallystream.operators.event_time import with_event_time

NOW = "2026-03-02T12:00:00Z"
SENTINEL = ("ERROR", "2026-03-02T12:00:00.000Z", "UNKNOWN", 0.0, True)


def decode_one(spark, value):
    df = decode_orders(messages(spark, [value]), NOW)
    r = df.select("order_id", "timestamp", "country", "amount", "malformed").first()
    return tuple(r)


def test_decode_plain_order(spark):
    got = decode_one(spark, '{"order_id":"123","timestamp":"2025-06-08T10:00:00Z","country":"US","amount":42.5}')
    assert got == ("123", "2025-06-08T10:00:00Z", "US", 42.5, False)


def test_order_round_trip(spark):
    df = spark.createDataFrame(
        [("abc", "2025-06-08T11:00:00Z", "DE", 99.99)], "order_id string, timestamp string, country string, amount double"
    )
    text = encode_orders(df).first()["value"]
    assert json.loads(text) == {"order_id": "abc", "timestamp": "2025-06-08T11:00:00Z", "country": "DE", "amount": 99.99}
    assert decode_one(spark, text) == ("abc", "2025-06-08T11:00:00Z", "DE", 99.99, False)


@pytest.mark.parametrize(
    "value, expected",
    [
        ('{"order_id":"a","country":"US","amount":1,"x":[1]}', ("a", None, "US", 1.0, False)),
        ('{"order_id":"a","country":"US"}', ("a", None, "US", 0.0, False)),
        ('{"order_id":"a","country":"US","amount":null}', ("a", None, "US", 0.0, False)),
        ('{"order_id":"a","country":"US","amount":""}', ("a", None, "US", 0.0, False)),
        ('{"order_id":"a","country":"US","amount":3}', ("a", None, "US", 3.0, False)),
        ('{"order_id":"a","country":"US","amount":"42.5"}', ("a", None, "US", 42.5, False)),
        ('{"order_id":"a","country":"US","amount":1,"amount":2}', ("a", None, "US", 2.0, False)),
        ('{"order_id":7,"country":"US","amount":1}', ("7", None, "US", 1.0, False)),
        ('{"order_id":true,"country":"US","amount":1}', ("true", None, "US", 1.0, False)),
        ('{"order_id":"a","country":"US","amount":1} trailing', ("a", None, "US", 1.0, False)),
        ('{"order_id":"a","amount":1}', ("a", None, "UNKNOWN", 1.0, False)),
        ('{"order_id":"a","country":null,"amount":1}', ("a", None, "UNKNOWN", 1.0, False)),
        ('{"order_id":"a","Country":"MX","amount":1}', ("a", None, "UNKNOWN", 1.0, False)),
        ('{"order_id":"a","country":" us ","amount":1}', ("a", None, " us ", 1.0, False)),
    ],
)
def test_well_formed_cases(spark, value, expected):
    assert decode_one(spark, value) == expected


@pytest.mark.parametrize("number", ["12.0", "1.50", "1e3", "-0", "1.5E-7", "1234567890123456789012345678901234567890123"])
def test_numbers_keep_their_json_text(spark, number):
    text = '{"x":"a \\\\\\" 1.50, ","order_id":%s,"y":[2.50,{"order_id":3}],"country": %s ,"amount":1}' % (number, number)
    assert decode_one(spark, text) == (number, None, number, 1.0, False)


def test_nan_text_amount(spark):
    got = decode_one(spark, '{"order_id":"a","country":"US","amount":"NaN"}')
    assert got[4] is False and got[3] != got[3]


# Deliberately broken message texts, made up for the test.
@pytest.mark.parametrize(
    "value",
    [
        '{"order_id":"a","country":"US","amount":"abc"}',
        '{"order_id":"a","country":"US","amount":true}',
        '{"order_id":"a","country":"US","amount":NaN}',
        '{"order_id":"a","country":"US","amount":[1,2]}',
        '{"order_id":"a","country":{"a":1},"amount":1}',
        '{"order_id":"a","country":"FI","amount":1,"country":{"code":"FI"}}',
        '{"order_id":"a","timestamp":{"ms":1},"amount":1}',
        "{'order_id':'a'}",
        '{"order_id":"a","country":"US"',
        "not json",
        "",
        "null",
        "NaN",
        "[1,2]",
        "5",
        None,
    ],
)
def test_malformed_become_sentinels(spark, value):
    assert decode_one(spark, value) == SENTINEL


@pytest.mark.parametrize(
    "ts, ms",
    [
        ("2025-06-08T10:00:00Z", 1749376800000),
        ("2025-06-08T10:00:59.999999999Z", 1749376859999),
        ("2025-06-08t10:00:00z", 1749376800000),
        ("2025-06-08T06:00:00.123456-04:00", 1749376800123),
        ("2025-06-08t06:00:00.1239-04:00", 1749376800123),
        ("2025-06-08T10:00:00+00:00", 1749376800000),
    ],
)
def test_event_time_parsed(spark, ts, ms):
    df = with_event_time(decode_orders(messages(spark, [json.dumps({"timestamp": ts})]), NOW), NOW)
    r = df.select("event_ms", "fallback").first()
    assert (r.event_ms, r.fallback) == (ms, False)


@pytest.mark.parametrize(
    "ts",
    [
        "2025-06-08T24:00:00Z",
        "2025-06-08T10:00:00",
        "2025-06-08 10:00:00",
        "2025",
        "2025-06-08T10:00Z",
        "2025-02-30T10:00:00Z",
        "1749376800000",
        "bad",
        "",
        None,
    ],
)
def test_event_time_fallback(spark, ts):
    df = with_event_time(decode_orders(messages(spark, [json.dumps({"timestamp": ts})]), NOW), NOW)
    r = df.select("event_ms", "fallback").first()
    assert (r.event_ms, r.fallback) == (1772452800000, True)


def test_offsets_refused_when_only_z_accepted(spark):
    values = [json.dumps({"timestamp": "2025-06-08T10:00:00+00:00"}), json.dumps({"timestamp": "2025-06-08T10:00:00Z"})]
    df = with_event_time(decode_orders(messages(spark, values), NOW), NOW, accept_offsets=False)
    got = [tuple(r) for r in df.orderBy("msg_offset").select("event_ms", "fallback").collect()]
    assert got == [(1772452800000, True), (1749376800000, False)]


def test_sentinel_keeps_now_and_parses(spark):
    df = with_event_time(decode_orders(messages(spark, ["nope"]), NOW), NOW)
    r = df.first()
    assert r.timestamp == "2026-03-02T12:00:00.000Z" and r.event_ms == 1772452800000 and r.fallback is False


def test_per_row_now(spark):
    df = messages(spark, ["nope"])
    own = F.date_trunc("millisecond", F.col("msg_ts"))
    r = with_event_time(decode_orders(df, own), own).first()
    assert r.timestamp == "2025-06-08T10:00:00.000Z"


def test_line_break_after_a_number_is_no_number(spark):
    assert decode_one(spark, '{"order_id":"a","country":"US","amount":"42\\n"}')[-1] is True
