"""Jobs that no SQL statement states exactly, checked against direct computations."""

import collections
import datetime as dt
import json
import os
import unicodedata

import pytest
from tallystream.plans import replay as RP


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_replay_values_round_trip(spark, folder):
    lines = {(r.file_path, r.line_no): r.line for r in spark.read.parquet(f"{folder}/order_lines.parquet").collect()}
    for r in RP.order_replay(spark, folder).collect():
        src = json.loads(lines[(r.file_path, r.line_no)].strip())
        src.pop("_ts", None)
        src["timestamp"] = r.send_time.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+00:00"
        assert json.loads(r.value) == src


def test_scan_fields_parse_to_line_values(spark, folder):
    lines = {(r.file_path, r.line_no): r.line for r in spark.read.parquet(f"{folder}/order_lines.parquet").collect()}
    seen = 0
    for r in RP.jsonl_order_scan(spark, folder).collect():
        text = lines[(r.file_path, r.line_no)].strip()
        if not r.ok:
            assert r.fields is None
            continue
        obj = json.loads(text)
        assert {k: json.loads(v) for k, v in r.fields.items()} == obj
        seen += 1
    assert seen > 0
