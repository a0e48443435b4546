"""Jobs over the stop calls in delivered snapshots: punctuality, predictions, changes and where delay arises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import calls, delay, flatten
from transitlake.session import use_utc
from transitlake.sources.snapshots import drop_extra_copies, read_snapshots
from transitlake.sources.tables import read_table

COPY = ("copy_file", "copy_row")


def _reports(spark: SparkSession, tables_dir: str, without_copies: bool = False) -> DataFrame:
    snapshots = read_snapshots(use_utc(spark), tables_dir)
    rows = flatten.estimated_calls(snapshots, keep=("ingest_ts", *COPY))
    return calls.valid_reports((drop_extra_copies(rows, snapshots) if without_copies else rows).drop(*COPY))


def line_punctuality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per line and day by what their last report says, and their mean delay; a call counts once."""
    return calls.line_punctuality(_reports(spark, tables_dir))


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far predicted departures were off, per line and minutes left until departure."""
    return calls.prediction_accuracy(_reports(spark, tables_dir, without_copies=True))


def call_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop call's versions over time; snapshots that repeat what was known add nothing."""
    return calls.change_history(_reports(spark, tables_dir))


def segment_delay_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running time and growth of delay between neighbouring stops, over all lines and days."""
    return calls.segment_delay_growth(_reports(spark, tables_dir))


def stop_delay_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and p95 departure delay per stop, with its name and place from the newest row of ``stops``.

    Both sides have one row per stop before they are joined, so Spark can
    broadcast the smaller one if its measured size allows, and no key is hot.
    """
    snapshots = read_snapshots(use_utc(spark), tables_dir)
    rows = drop_extra_copies(flatten.estimated_calls(snapshots, keep=COPY), snapshots)
    delays = delay.call_delays(rows.where(F.col("stop") != "")).groupBy(F.col("stop").alias("stop_point_ref")).agg(
        F.count("*").alias("calls_count"), F.avg("delay_s").alias("avg_delay_s"), F.percentile("delay_s", 0.95).alias("p95_delay_s"))
    place = ["stop_name", "area", "latitude", "longitude"]
    newest = read_table(spark, tables_dir, "stops").groupBy("stop_point_ref").agg(F.max(F.struct("published_ts", "stop_version_id", *place)).alias("newest"))
    return delays.join(newest, "stop_point_ref", "left").select(
        "stop_point_ref", *(F.col(f"newest.{c}").alias(c) for c in place), "calls_count", "avg_delay_s", "p95_delay_s")
