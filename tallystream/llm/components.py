"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallystream.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a, b), named by its least node.

    Returns node, component.  Alternates two star operations until only stars are left:
    the larger neighbours of a node are linked to the least node it knows, then its
    smaller ones are.  Rounds grow with the logarithm of the longest chain, each moves a
    link a few times, and no group is held in one task.  Links with a null or from a node
    to itself say nothing.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        before = state
        known = stars.union(stars.select("b", "a")).toDF("b", "other").groupBy("b").agg(F.min("other").alias("least"))
        large = stars.join(known, "b").select("a", F.least("b", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        stars = stored(small.where("a <> b").distinct())
