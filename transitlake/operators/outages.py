"""Unbroken runs of failed collection attempts.

A source's log is cut into UTC days, so that no task holds a whole source.
Runs are found within each day; those that touch a day's border are then
joined, from one row for each source and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feed_outages(polls: DataFrame) -> DataFrame:
    """One row per outage: its first attempt, the number of failed ones, and when the next attempt succeeded."""
    failed = F.col("error_class").isNotNull()
    attempts = polls.select("source", F.to_date("started_ts").alias("day"), "started_ts", "poll_id", failed.alias("failed"))
    order = Window.partitionBy("source", "day").orderBy("started_ts", "poll_id")
    # A run starts with a success and goes on with the failures after it; run 0 has the failures before a day's first success.
    runs = attempts.withColumn("run", F.sum((~F.col("failed")).cast("bigint")).over(order)).groupBy("source", "day", "run").agg(
        F.count_if("failed").alias("n"), F.min(F.when(F.col("failed"), F.struct("started_ts", "poll_id"))).alias("first"),
        F.min(F.when(~F.col("failed"), F.col("started_ts"))).alias("success"))
    runs = runs.withColumn("recovered", F.lead("success").over(Window.partitionBy("source", "day").orderBy("run")))
    within = runs.where("run > 0 and recovered is not null").select("source", "n", "first", "recovered")

    head, tail = F.col("run") == 0, (F.col("run") > 0) & F.col("recovered").isNull()
    days = runs.groupBy("source", "day").agg(
        F.sum(F.when(head, F.col("n"))).alias("head_n"), F.min(F.when(head, F.col("first"))).alias("head_first"), F.min("success").alias("success"),
        F.sum(F.when(tail, F.col("n"))).alias("tail_n"), F.min(F.when(tail, F.col("first"))).alias("tail_first"))
    # Days without any success lie within one outage: all that stands between two successes has the same number of successful days before it.
    earlier = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum(F.col("success").isNotNull().cast("bigint")).over(earlier), F.lit(0)))
    piece = lambda gap, n, first, recovered: F.struct(gap.alias("gap"), F.col(n).alias("n"), F.col(first).alias("first"), recovered.alias("recovered"))
    pieces = days.select("source", F.inline(F.array(
        piece(F.col("before"), "head_n", "head_first", F.col("success")),
        piece(F.col("before") + 1, "tail_n", "tail_first", F.lit(None).cast("timestamp")))))
    across = pieces.groupBy("source", "gap").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.min("recovered").alias("recovered")).drop("gap")
    return within.unionByName(across).where("n > 0").select(
        "source", F.col("first.poll_id").alias("first_poll_id"), F.col("first.started_ts").alias("outage_start"),
        F.col("recovered").alias("recovered_ts"), F.col("n").alias("failed_attempts"))
