"""Jobs over the collection log (``poll_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import polls
from transitlake.session import new_work_path, use_utc
from transitlake.sinks.points import FolderStore, to_points, write_points
from transitlake.sinks.tables import materialize
from transitlake.sources.tables import read_table


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "poll_log")


def health_point_rows(health: DataFrame) -> DataFrame:
    """``pipeline_health`` points (tags source and feed); NULL fields are left out when encoded."""
    return to_points(health, "pipeline_health", {"source": F.col("source"), "feed": F.col("feed")},
                     polls.HEALTH_POINT_FIELDS)


def poll_health_points(spark: SparkSession, tables_dir: str, store=None) -> DataFrame:
    """One health row per attempt, also written as points to the metric store."""
    health = materialize(polls.health_points(_polls(spark, tables_dir)), new_work_path(spark, "poll-health"))
    write_points(health_point_rows(health), store or FolderStore(new_work_path(spark, "metric-store")),
                 precision="ns")
    return health


def encode_health_line_protocol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attempt's pipeline_health point as one line of line protocol (nanosecond time)."""
    return polls.health_line_protocol(polls.health_points(_polls(spark, tables_dir)))


def classify_poll_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts labelled http, hdfs or other, with HTTP status and the first 300 characters of the body."""
    return polls.classify_failures(_polls(spark, tables_dir))


def hourly_poll_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successes and failures by kind per source and UTC hour of the poll start."""
    return polls.hourly_outcomes(_polls(spark, tables_dir))


def write_metric_points(spark: SparkSession, tables_dir: str, store=None, batch_size: int = 500) -> DataFrame:
    """Deliver every attempt's health point in batches from the executors; returns one receipt per batch.

    An empty input sends nothing and returns no receipts.
    """
    health = polls.health_points(_polls(spark, tables_dir))
    return write_points(health_point_rows(health), store or FolderStore(new_work_path(spark, "metric-store")),
                        precision="ns", batch_size=batch_size)


def hourly_poll_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and p95 fetch and total time of successful polls per source and hour."""
    return polls.hourly_poll_latency(polls.health_points(_polls(spark, tables_dir)))
