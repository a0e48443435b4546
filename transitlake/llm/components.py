"""Connected components of a graph, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.frames import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node hangs its larger
    neighbours, then its smaller ones, below the smallest it knows. Depth halves
    each time, so the number of rounds grows with the logarithm of the longest
    path. Links to a node itself don't count.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        moved = hung.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = staged(moved.union(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
