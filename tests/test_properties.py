"""Properties: totals do not depend on partitioning; in-order streams equal the batch."""

import os

from frames import keyed_diff
from helpers import at, order
from tallystream.plans import order_totals as OT

NOW = "2026-03-02T12:00:00Z"


def test_totals_independent_of_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    results = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        df = OT.order_totals_batch(spark, folder).repartition(int(n))
        results.append(sorted((r.country, r.windowStart, r.totalAmount) for r in df.collect()))
        minute = OT.country_minute_totals(spark, folder)
        results.append(sorted((r.country, r.windowStart, r.totalAmount) for r in minute.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert not keyed_diff(results[0], results[2], 2) and not keyed_diff(results[1], results[3], 2)
