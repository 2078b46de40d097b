"""Connected components of a graph of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshape.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the long columns ``a`` and ``b``. In each round every node hands its smallest
    neighbour to its larger neighbours, and then to its smaller ones, which shortens long chains fast;
    links end as stars around the smallest nodes. Neither step adds links. No task holds all links of a node: minima are merged before the shuffle.

    Returns ``node`` and ``component``, for linked nodes only. Loops and repeated links don't matter.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = stored(links.select(*pair).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
