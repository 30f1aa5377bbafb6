"""Dense numbers and running totals against plain Python, with one hot key."""

import random
from collections import Counter, defaultdict

from tallystream.operators.ordering import numbered, running_totals


def test_numbers_and_running_totals(spark):
    draw = random.Random(8)
    rows = [(draw.choice(["hot", "hot", "a", "b"]), t, float(draw.randrange(-50, 50))) for t in draw.sample(range(100000), 3000)]
    df = spark.createDataFrame(rows, "k string, t long, x double").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = numbered(df, ["t"], "n", start=1).collect()
        start = spark.createDataFrame([("hot", 1000.0)], "k string, _start double")
        totals = running_totals(df, ["k"], ["t"], "x", start).collect()
        assert numbered(df.limit(0), ["t"], "n").count() == 0
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.n for r in sorted(places, key=lambda r: r.t)] == list(range(1, 3001))
    sums, counts, want = defaultdict(float, hot=1000.0), Counter(), {}
    for k, t, x in sorted(rows, key=lambda r: r[1]):
        sums[k] += x
        counts[k] += 1
        want[t] = (sums[k], counts[k])
    assert {r.t: (r.running_sum, r.running_count) for r in totals} == want
