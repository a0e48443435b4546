"""Departure delay per UTC hour, from estimated stop calls.

delay = expected minus aimed departure in seconds (negative when early). A
call seen in several snapshots counts once per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.times import hour_start, seconds_between

HOUR = ["dt", "hr"]


def call_delays(calls: DataFrame) -> DataFrame:
    """``delay_s`` of each call with both times readable."""
    return calls.where(F.col("aimed_ts").isNotNull() & F.col("expected_ts").isNotNull()).withColumn(
        "delay_s", seconds_between(F.col("aimed_ts"), F.col("expected_ts"))
    )


def hourly_avg_delay(delays: DataFrame) -> DataFrame:
    return delays.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.avg("delay_s").alias("avg_delay_s"),
    )


def hourly_p95_delay(delays: DataFrame) -> DataFrame:
    """Exact continuous 95th percentile (linear interpolation at rank 0.95*(n-1)).

    ``percentile`` keeps a value -> count map per group and merges it
    partially on the map side; delays have a bounded number of distinct values,
    so the state stays small even for the busiest hour.
    """
    return delays.groupBy(*HOUR).agg(F.percentile("delay_s", 0.95).alias("p95_delay_s"))


def approx_hourly_p95_delay(delays: DataFrame) -> DataFrame:
    """95th percentile per hour from the counts of each delay.

    Counting first splits a busy hour over many tasks; what is left to sort
    are its distinct delays.
    """
    counts = delays.groupBy(*HOUR, "delay_s").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*HOUR).agg(
        F.sum("n").alias("calls_count"), F.percentile("delay_s", 0.95, F.col("n")).alias("p95_delay_s"))


#: Size of the quantile sketches. Ranks read from one are off by about 0.3% at most, however many were merged.
SKETCH_SIZE = 1024


def delay_summaries(delays: DataFrame) -> DataFrame:
    """Per hour: number of delays, and a quantile sketch of them that can be merged with others."""
    return delays.groupBy(*HOUR).agg(
        F.count("delay_s").alias("calls_count"), F.kll_sketch_agg_double("delay_s", SKETCH_SIZE).alias("delays"))


def add_summaries(existing: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge the summaries of a batch into those stored for the same hours."""
    rows = updates if existing is None else existing.unionByName(updates)
    return rows.groupBy(*HOUR).agg(
        F.sum("calls_count").alias("calls_count"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))


def hourly_delay_metrics(delays: DataFrame) -> DataFrame:
    """Count, mean and exact p95 per hour in one aggregation, with the hour start."""
    return delays.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.avg("delay_s").alias("avg_delay_s"),
        F.percentile("delay_s", 0.95).alias("p95_delay_s"),
    ).withColumn("time", hour_start(F.col("dt"), F.col("hr")))


def line_hourly_delay(delays: DataFrame) -> DataFrame:
    """Per valid line and hour: calls, mean and exact p95 delay (the per-line view of the panels)."""
    valid = delays.where(F.col("line").isNotNull() & (F.col("line") != ""))
    return valid.groupBy(*HOUR, "line").agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.avg("delay_s").alias("avg_delay_s"),
        F.percentile("delay_s", 0.95).alias("p95_delay_s"),
    )


def stop_hourly_delay(delays: DataFrame) -> DataFrame:
    """Per stop and hour: calls, mean and exact p95 delay."""
    return delays.where(F.col("stop").isNotNull()).groupBy(*HOUR, "stop").agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.avg("delay_s").alias("avg_delay_s"),
        F.percentile("delay_s", 0.95).alias("p95_delay_s"),
    )
