"""Continued runs, corrections and exported files against one plain-Python pass over the topic."""

import collections
import datetime as dt
import os

import pytest

from helpers import write_table
from tallystream import schemas
from tallystream.plans import corrections, export


def same(got, want):
    assert got == pytest.approx(want, rel=1e-9, abs=1e-6, nan_ok=True)


def test_exported_lines_are_prepared_once(spark, scratch, capsys):
    # Messages made up for this test, some of them broken on purpose.
    stamp = '"timestamp":"2026-03-02T08:00:00Z"'
    good = {"{%s}" % stamp: None, " {%s}\t" % stamp: "{%s}" % stamp, '{%s,\r\n"a":{"b":"}"}}' % stamp: '{%s,  "a":{"b":"}"}}' % stamp}
    bad = ["{%s} {}" % stamp, "{%s}}" % stamp, "{%s}]" % stamp, "{%s" % stamp, "{}", "", " \n", None]
    at = dt.datetime(2026, 3, 2, 8)
    rows = [(0, n, at, None, value) for n, value in enumerate([*good, *bad])]
    write_table(spark.createDataFrame(rows, schemas.ORDER_MESSAGE), scratch, "order_messages")
    lines = export.export_replay_files(spark, scratch, os.path.join(scratch, "out"))
    assert [r.line for r in lines.orderBy("line_no").collect()] == [line or value for value, line in good.items()]
    aside = spark.read.parquet(os.path.join(scratch, "out", "set_aside")).orderBy("msg_offset")
    assert [r.value for r in aside.collect()] == bad
    lines.explain()
    assert "regexp_replace" not in capsys.readouterr().out
