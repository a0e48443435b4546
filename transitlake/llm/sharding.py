"""Splitting documents into shards of nearly equal size.

Longest-processing-time scheduling: groups of rows that must stay together go,
largest first, to the shard with the least so far, which a heap finds. Only
large groups are placed one by one; smaller ones are first bundled by their
hash, so that the number of things to place doesn't grow with the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.frames import numbered, without

#: Bundles of small groups. A group is large if it is larger than the mean bundle, so there are no more large groups than bundles.
BUNDLES = 1 << 14


def place(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (item, size): the largest first, each to the least loaded shard (the smallest number among equals)."""
    loads = [(0, shard) for shard in range(shards)]
    where = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        where[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return where


def shard_rows(rows: DataFrame, group: Column, size: Column, shards: int, order: list[str]) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard, from 0 without gaps.

    Rows of equal ``group`` (any type; null is a group too) share a shard.
    ``rows`` must give the same rows in the same partitions each time, as a
    stored table does, with a column ``part`` that says which partition wrote
    each. Columns named shard and slot are replaced.
    """
    spark = rows.sparkSession
    rows = without(rows, ["shard", "slot"]).withColumn("_group", F.xxhash64(group)).withColumn("_size", size)
    groups = rows.groupBy("_group").agg(F.sum("_size").alias("_size"))
    total = groups.agg(F.sum("_size")).first()[0] or 0
    large = groups.where(F.col("_size") * BUNDLES > F.lit(total)).collect()
    small = (groups.where(F.col("_size") * BUNDLES <= F.lit(total))
             .groupBy(F.pmod("_group", F.lit(BUNDLES)).alias("_bundle")).agg(F.sum("_size").alias("_size")).collect())
    where = place([((0, r[0]), r[1]) for r in small] + [((1, r[0]), r[1]) for r in large], shards)
    table = lambda kind, key, shard: F.broadcast(spark.createDataFrame(
        [(k, s) for (t, k), s in where.items() if t == kind], f"{key} long, {shard} int"))
    placed = (rows.withColumn("_bundle", F.pmod("_group", F.lit(BUNDLES)))
              .join(table(1, "_group", "_own"), "_group", "left").join(table(0, "_bundle", "_shared"), "_bundle", "left")
              .withColumn("shard", F.coalesce("_own", "_shared")).drop("_own", "_shared", "_bundle", "_group", "_size"))
    return numbered(placed, "shard", "part", order, "slot")
