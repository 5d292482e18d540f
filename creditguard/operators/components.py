"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditguard.sinks.intermediate import stored


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of each node at the smallest of them and the node itself: its larger
    neighbours if ``both_ways``, else its smaller ones and the node."""
    if both_ways:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it is linked with over any number of links)
    for every node of ``links`` (two columns of integers) but the smallest of each component.

    Two steps alternate until nothing changes: larger neighbours move to the smallest one, then
    smaller ones do. Each makes the graph flatter without parting a component, and the number
    of rounds grows with the logarithm of its size. A round's links are written down, so a lost
    executor costs no earlier round. No step gathers a node's neighbours.
    """
    links = links.toDF("a", "b")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links, before = stored(_to_smallest(_to_smallest(links, True), False), "links"), state
