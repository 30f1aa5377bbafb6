"""Jobs that write: what they return is what their output folder holds."""

import json
import os

from frames import diff_rows
from tallystream.plans import order_totals as OT
from tallystream.plans import replay as RP


def texts(folder):
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    return [line for p in parts for line in open(os.path.join(folder, p), encoding="utf-8").read().split("\n")[:-1]]


def test_totals_are_written_once(spark, tiny_dir, scratch):
    for name, run, job in [
        ("batch", OT.run_order_totals_batch, OT.order_totals_batch),
        ("backfill", OT.run_backfill, OT.backfill_window_totals),
    ]:
        out = os.path.join(scratch, name)
        rows = run(spark, tiny_dir, out).collect()
        assert rows and sorted(r.value for r in rows) == sorted(texts(out))
        assert not diff_rows([tuple(r) for r in rows], [tuple(r) for r in job(spark, tiny_dir).collect()])


def test_replay_is_published_in_send_order(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "orders")
    rows = RP.publish_replay(spark, tiny_dir, out).collect()
    written = texts(out)
    assert rows and sorted(r.value for r in rows) == sorted(written)
    times = [json.loads(t)["timestamp"] for t in written]
    assert times == sorted(times)
