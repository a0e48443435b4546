"""Stop calls over time: each snapshot reports a call anew, and the last report tells what became of it.

A call is one ``(line, journey, call_order)``. Rows are those of
``flatten.estimated_calls`` with ``ingest_ts``. Redelivered snapshots change
nothing here, because copies report the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.journeys import is_valid_line
from transitlake.functions.times import seconds_between

CALL = ["line", "journey", "call_order"]
#: What a report says, in the order that decides between several reports of one snapshot; NULL is lowest.
STATE = ["aimed_ts", "expected_ts", "status", "stop"]


def valid_reports(calls: DataFrame) -> DataFrame:
    """Reports that say which call they are about and when it was due."""
    known = F.col("journey").isNotNull() & F.col("call_order").isNotNull() & F.col("aimed_ts").isNotNull()
    return calls.where(is_valid_line(F.col("line")) & known)


def last_reports(reports: DataFrame) -> DataFrame:
    """One row per call, from the latest snapshot that reports it.

    The maximum of a struct, which is combined before the shuffle, so a call
    seen in many snapshots is sent on once for each task.
    """
    last = F.max(F.struct("ingest_ts", "snapshot_id", *STATE)).alias("last")
    return reports.groupBy(*CALL).agg(last).select(*CALL, "last.*")


def line_punctuality(reports: DataFrame) -> DataFrame:
    """Per UTC date of the aimed departure and line: calls by final status, and their mean delay."""
    status = F.coalesce("status", F.lit(""))
    known = {"on_time_count": "onTime", "delayed_count": "delayed", "cancelled_count": "cancelled"}
    last = last_reports(reports).withColumn("dt", F.date_format("aimed_ts", "yyyy-MM-dd"))
    return last.groupBy("dt", "line").agg(
        F.count("*").alias("calls_count"), *(F.count_if(status == value).alias(name) for name, value in known.items()),
        F.count_if(~status.isin(*known.values())).alias("other_count"),
        F.avg(seconds_between(F.col("aimed_ts"), F.col("expected_ts"))).alias("avg_delay_s"))


def prediction_accuracy(reports: DataFrame) -> DataFrame:
    """Per line and minutes left: how far predicted departures were from that of the call's last report."""
    last = F.max(F.struct("ingest_ts", "snapshot_id", *STATE)).over(Window.partitionBy(*CALL))
    rows = reports.withColumn("last", last).withColumn("departure", F.col("last.expected_ts"))
    error = seconds_between(F.col("departure"), F.col("expected_ts"))
    lead = F.floor((F.unix_micros("departure") - F.unix_micros("ingest_ts")) / F.lit(60_000_000)).cast("bigint")
    earlier = (F.col("snapshot_id") != F.col("last.snapshot_id")) & F.col("expected_ts").isNotNull() & (F.col("ingest_ts") <= F.col("departure"))
    return rows.where(earlier).groupBy("line", lead.alias("lead_minutes")).agg(
        F.count("*").alias("predictions_count"), F.avg(error).alias("avg_error_s"), F.avg(F.abs(error)).alias("avg_abs_error_s"))


def change_history(reports: DataFrame) -> DataFrame:
    """The versions of each call: runs of snapshots that say the same of it."""
    state = STATE[:3]
    states = reports.groupBy(*CALL, "ingest_ts", "snapshot_id").agg(F.max(F.struct(*state)).alias("state"))
    order = Window.partitionBy(*CALL).orderBy("ingest_ts", "snapshot_id")
    before = F.lag("state").over(order)
    changed = (before.isNull() | ~F.col("state").eqNullSafe(before)).cast("bigint")
    versions = states.withColumn("changed", changed).withColumn("version", F.sum("changed").over(order)).groupBy(*CALL, "version").agg(
        F.first("state").alias("state"), F.min("ingest_ts").alias("valid_from"), F.count("*").alias("snapshots_count"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(*CALL).orderBy("version"))
    return versions.select(*CALL, "version", "state.*", "valid_from", valid_to.alias("valid_to"), "snapshots_count")


def segment_delay_growth(reports: DataFrame) -> DataFrame:
    """Running time and growth of delay between stops that follow each other on a journey."""
    last = last_reports(reports)
    order = Window.partitionBy("line", "journey").orderBy("call_order")
    after = F.lead(F.struct("call_order", *STATE)).over(order)
    pairs = last.withColumn("next", after).where((F.col("next.call_order") == F.col("call_order") + 1) & (F.col("stop") != "") & (F.col("next.stop") != "")
                                                 & F.col("expected_ts").isNotNull() & F.col("next.expected_ts").isNotNull())
    run = seconds_between(F.col("expected_ts"), F.col("next.expected_ts"))
    planned = seconds_between(F.col("aimed_ts"), F.col("next.aimed_ts"))
    return pairs.groupBy(F.col("stop").alias("from_stop"), F.col("next.stop").alias("to_stop")).agg(
        F.count("*").alias("runs_count"), F.avg(run).alias("avg_run_s"), F.avg(run - planned).alias("avg_growth_s"))
