"""Replaying order files onto a new timeline."""

import json

import pytest

from helpers import write_table
from tallystream import schemas
from tallystream.operators.replay import source_time
from tallystream.plans import replay as RP


def lines_table(spark, folder, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    write_table(spark.createDataFrame(rows, schemas.ORDER_LINE), folder, "order_lines")
    return folder


def line(ts, **extra):
    return json.dumps({"order_id": "x", "timestamp": ts, "country": "US", "amount": 1.0, **extra})


ORDERED = [
    line("2025-11-14T10:00:30Z", _ts=5, channel="web"),
    line("2025-11-14T10:00:10Z"),
    "   ",
    line("2025-11-14T10:00:50+00:00"),
    line("2025-11-14T11:01:05+01:00"),
    "\t" + line("2025-11-14T10:01:20.000Z") + "  ",
]


def test_rebase_and_clamp(spark, scratch):
    d = lines_table(spark, scratch, {"a.jsonl": ORDERED})
    got = RP.replay_schedule(spark, d, now="2025-11-20T12:34:56Z").orderBy("line_no").collect()
    times = [(r.rebased.strftime("%H:%M:%S"), r.send_time.strftime("%H:%M:%S"), r.held_us) for r in got]
    assert times == [
        ("12:35:20", "12:35:20", 0),
        ("12:35:00", "12:35:20", 20_000_000),
        ("12:35:40", "12:35:40", 0),
        ("12:35:55", "12:35:55", 0),
        ("12:36:10", "12:36:10", 0),
    ]


def test_anchor_on_a_full_minute(spark, scratch):
    d = lines_table(spark, scratch, {"a.jsonl": ORDERED})
    first = RP.replay_schedule(spark, d, now="2025-11-20T12:35:00Z").orderBy("rebased").first()
    assert first.rebased.strftime("%H:%M:%S") == "12:36:00"


def test_restamped_value_keeps_keys(spark, scratch):
    d = lines_table(spark, scratch, {"a.jsonl": ORDERED})
    r = RP.order_replay(spark, d, now="2025-11-20T12:34:56Z").where("line_no = 1").first()
    obj = json.loads(r.value)
    assert obj == {"order_id": "x", "timestamp": "2025-11-20T12:35:20.000000+00:00", "country": "US", "amount": 1.0, "channel": "web"}


def test_bad_and_empty_files_rejected(spark, scratch):
    # The broken lines below are made up for the test.
    files = {
        "good.jsonl": ORDERED,
        "trunc.jsonl": [line("2025-11-14T10:00:00Z"), '{"order_id": "y", "timest'],
        "nots.jsonl": [line("2025-11-14T10:00:00Z"), json.dumps({"order_id": "z"})],
        "badts.jsonl": [line("2025-11-14T10:00:00Z"), line("2025-11-14 10:00:00")],
        "blank.jsonl": ["", "  ", "\t"],
        "trailing.jsonl": [line("2025-11-14T10:00:00Z") + ' {"b": 1}'],
    }
    d = lines_table(spark, scratch, files)
    status = {r.file_path: (r.status, r.bad_lines, r.blank_lines, r.orders) for r in RP.replay_file_check(spark, d).collect()}
    assert status["good.jsonl"] == ("ok", 0, 1, 5)
    assert status["blank.jsonl"][0] == "empty"
    assert all(status[f][0] == "bad" for f in ("trunc.jsonl", "nots.jsonl", "badts.jsonl", "trailing.jsonl"))
    reasons = {r.file_path: r.reason for r in RP.replay_line_check(spark, d).collect()}
    assert reasons == {"trunc.jsonl": "not_object", "nots.jsonl": "no_timestamp", "badts.jsonl": "bad_timestamp", "trailing.jsonl": "not_object"}
    replayed = {r.file_path for r in RP.order_replay(spark, d, now="2025-11-20T12:00:00Z").collect()}
    assert replayed == {"good.jsonl"}


def test_scan_keeps_all_keys(spark, scratch):
    d = lines_table(spark, scratch, {"a.jsonl": ['{"a": 1, "a": {"b": [1, 2]}, "c": "x"}', "oops", " "]})
    got = {r.line_no: (r.ok, r.fields) for r in RP.jsonl_order_scan(spark, d).collect()}
    assert got[2] == (False, None) and 3 not in got
    ok, fields = got[1]
    assert ok and {k: json.loads(v) for k, v in fields.items()} == {"a": {"b": [1, 2]}, "c": "x"}


def test_time_bounds(spark, scratch):
    d = lines_table(spark, scratch, {"a.jsonl": ORDERED})
    r = RP.replay_time_bounds(spark, d).first()
    assert (r.out_of_order, r.span_s) == (1, 70) and r.first_time.strftime("%H:%M:%S") == "10:00:30"


def test_send_times_never_decrease(spark, tiny_dir):
    rows = RP.order_replay(spark, tiny_dir).select("file_path", "line_no", "send_time").collect()
    by_file = {}
    for r in sorted(rows, key=lambda r: (r.file_path, r.line_no)):
        prev = by_file.get(r.file_path)
        assert prev is None or r.send_time >= prev
        by_file[r.file_path] = r.send_time


def test_publish_in_send_order_and_reject_empty(spark, scratch):
    import os

    d = lines_table(spark, scratch, {"a.jsonl": ORDERED})
    out = os.path.join(scratch, "out")
    RP.publish_replay(spark, d, out, now="2025-11-20T12:34:56Z")
    sent = []
    for name in sorted(f for f in os.listdir(out) if f.startswith("part-")):
        with open(os.path.join(out, name)) as fh:
            sent += [json.loads(line)["timestamp"] for line in fh if line.strip()]
    assert len(sent) == 5 and sent == sorted(sent)
    empty = lines_table(spark, os.path.join(scratch, "empty"), {"b.jsonl": ["", " "]})
    with pytest.raises(RP.NothingToReplay):
        RP.publish_replay(spark, empty, os.path.join(scratch, "out2"))


@pytest.mark.parametrize("tail", ["}]", "}] junk", "} junk", "}, 1", "}}", "}, \"a\": 1"])
def test_text_after_the_object_makes_a_line_bad(spark, scratch, tail):
    # The broken endings are made up for the test.
    d = lines_table(spark, scratch, {"a.jsonl": [line("2025-11-14T10:00:00Z")[:-1] + tail]})
    assert [r.reason for r in RP.replay_line_check(spark, d).collect()] == ["not_object"]


def test_rare_iso_forms_of_source_times(spark):
    want = {
        "2025-11-14T10Z": "2025-11-14 10:00:00", "2025-11-14T24:00:00Z": "2025-11-15 00:00:00", "2025-11-14T24:00:01Z": None,
        "2025-W46-5T10:00:00Z": "2025-11-14 10:00:00", "2025W465T10Z": "2025-11-14 10:00:00", "2025-W46T10Z": "2025-11-10 10:00:00",
        "2026-W53-1T10Z": "2026-12-28 10:00:00", "2025-W53-1T10Z": None, "2025-W00-1T10Z": None,
        "2025-318T10:00:00Z": "2025-11-14 10:00:00", "2024366T10Z": "2024-12-31 10:00:00", "2025-366T10Z": None, "2025-000T10Z": None,
        "2025-11-14T10:60:00Z": None, "2025-11-14T10:00:60Z": None, "2025-11-14T10:00:00+25:00": None,
    }
    table = spark.createDataFrame([(t,) for t in want], "t string")
    assert {r.t: r.s for r in table.select("t", source_time(table["t"]).cast("string").alias("s")).collect()} == want


def test_topic_log_in_send_order(spark, tiny_dir):
    log = RP.publish_topic_log(spark, tiny_dir, now="2026-03-02T12:00:00Z")
    got = log.collect()  # files in name order
    assert [r.msg_offset for r in got] == list(range(len(got)))
    assert [(r.send_time, r.file_path.encode(), r.line_no) for r in got] == sorted((r.send_time, r.file_path.encode(), r.line_no) for r in got)
    want = RP.order_replay(spark, tiny_dir, now="2026-03-02T12:00:00Z").collect()
    key = lambda r: (r.file_path, r.line_no, r.send_time, json.dumps(json.loads(r.value), sort_keys=True))
    assert sorted(map(key, got)) == sorted(map(key, want))


def test_iso_forms_of_source_times(spark):
    good = ["2025-11-14T11:00:00+0100", "2025-11-14T11:00:00+01", "2025-11-14T10:00Z", "20251114T100000Z", "2025-11-14T10:00:00,0Z", "2025-11-14T04:30:00.000000000-05:30", "20251114T1000Z"]
    bad = ["2025-11-14T10:00:00", "2025-11-14 10:00:00Z", "2025-02-30T10:00:00Z", "2025-11-14T10:00:00Z\n", "2025-1114T10:00:00Z", "2025-11-14T25:00Z"]
    table = spark.createDataFrame([(t,) for t in good + bad], "t string")
    got = {r.t: r.s for r in table.select("t", source_time(table["t"]).cast("string").alias("s")).collect()}
    assert {got[t] for t in good} == {"2025-11-14 10:00:00"} and {got[t] for t in bad} == {None}
