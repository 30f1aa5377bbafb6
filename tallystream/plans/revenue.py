"""Reports over the latest emitted totals: rankings, and deviations from the usual level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.plans.totals import latest_totals_upsert

HOUR_MS = 3_600_000


def _minutes(latest: DataFrame) -> DataFrame:
    """Each minute with a total of any country: its place, and the place after the last one within the hour it begins.

    One row a minute, so one task can put them in order.
    """
    order = Window.orderBy("windowStart")
    ahead = order.rangeBetween(0, HOUR_MS - 1)
    places = latest.select("windowStart").distinct().withColumn("place", F.row_number().over(order))
    return places.withColumn("past", F.col("place") + F.count("*").over(ahead)).withColumn("last", F.max("place").over(Window.partitionBy()))


def _with_silent_minutes(latest: DataFrame, until: Column) -> DataFrame:
    """Totals, and rows with a null total for the minutes after each one, up to the country's next or to ``until``."""
    minutes = _minutes(latest)
    placed = latest.select("country", "windowStart", "totalAmount").join(minutes, "windowStart")
    following = F.lead("place").over(Window.partitionBy("country").orderBy("place"))
    gaps = placed.withColumn("next", F.least(F.coalesce(following, until), until))
    filled = gaps.select("country", F.col("place").alias("own"), "totalAmount", F.explode(F.sequence("place", F.col("next") - 1)).alias("place"))
    return filled.join(minutes.select("place", "windowStart"), "place").select(
        "country", "windowStart", F.when(F.col("own") == F.col("place"), F.col("totalAmount")).alias("totalAmount")
    )


def trailing_hour_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked at each minute by the sum of their totals in the hour that ends with it."""
    rows = _with_silent_minutes(latest_totals_upsert(spark, data_dir), F.col("past"))
    hour = Window.partitionBy("country").orderBy("windowStart").rangeBetween(1 - HOUR_MS, 0)
    sums = rows.select("windowStart", "country", F.round(F.sum("totalAmount").over(hour), 2).alias("hour_amount"), F.count("totalAmount").over(hour).alias("minutes"))
    return sums.withColumn("rank", F.rank().over(Window.partitionBy("windowStart").orderBy(F.desc("hour_amount"))).cast("long"))


def _median(values: Column) -> Column:
    """Middle of an array's values, or the mean of the two middle ones; null when empty."""

    def middle(v: Column) -> Column:
        half = (F.size(v) / 2).cast("int")
        return F.when(F.size(v) % 2 == 1, F.get(v, half)).otherwise((F.get(v, half - 1) + F.get(v, half)) / 2)

    return F.get(F.transform(F.array(F.array_sort(values)), middle), F.lit(0))


def total_deviation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each country's minute lies from its median in the hour before, in median deviations.

    Minutes without a total count as 0.0 from the country's first total on.
    """
    rows = _with_silent_minutes(latest_totals_upsert(spark, data_dir), F.col("last") + 1).fillna(0.0, ["totalAmount"])
    before = Window.partitionBy("country").orderBy("windowStart").rangeBetween(-HOUR_MS, -1)
    history = rows.withColumn("_history", F.collect_list("totalAmount").over(before)).withColumn("usual", _median(F.col("_history")))
    spread = _median(F.transform("_history", lambda x: F.abs(x - F.col("usual"))))
    scored = history.withColumn("spread", spread)
    return scored.select(
        "country", "windowStart", "totalAmount", "usual", "spread",
        F.when(F.col("spread") != 0, (F.col("totalAmount") - F.col("usual")) / F.nullif(F.col("spread"), F.lit(0.0))).alias("score"),
    )
