"""Manifest rows: building them from the raw zone, and checking the topic against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.times import hour_keys, iso_instant, seconds_between

DEFAULT_FEED = "estimated_timetable_all"
DEFAULT_URL = "v2/estimated-timetable?LineRef=ALL"
MANIFEST_COLUMNS = ["source", "feed", "ingest_time_utc", "payload_bytes", "hdfs_path", "url"]


def stamp_to_iso(stamp):
    """``20260302T000400Z`` -> ``2026-03-02T00:04:00+00:00``."""
    return F.regexp_replace(
        stamp, r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})Z$", "$1-$2-$3T$4:$5:$6+00:00"
    )


def build_manifest(files: DataFrame, feed: str = DEFAULT_FEED, url: str = DEFAULT_URL) -> DataFrame:
    """One six-field manifest row per snapshot file (from ``snapshot_files``)."""
    return files.select(
        "source",
        F.lit(feed).alias("feed"),
        stamp_to_iso(F.col("stamp")).alias("ingest_time_utc"),
        F.col("length").cast("bigint").alias("payload_bytes"),
        F.col("path").alias("hdfs_path"),
        F.lit(url).alias("url"),
    )


def manifest_messages(manifest: DataFrame) -> DataFrame:
    """Each manifest row as an unkeyed JSON message holding exactly the six fields.

    NULL fields are written as JSON ``null`` so every message has all six
    keys; non-ASCII text is written as itself.
    """
    body = F.struct(*[F.col(c) for c in MANIFEST_COLUMNS])
    return manifest.select("hdfs_path", F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per hdfs_path: the earliest message by broker time, partition, offset, and the copy count.

    A single aggregation with map-side combine; repeated messages never move
    more than one partial row per path and task.
    """
    first = F.min(F.struct(
        "broker_ts", "partition", "offset", "source", "feed", "ingest_time_utc", "payload_bytes", "url"
    )).alias("first")
    return messages.groupBy("hdfs_path").agg(first, F.count(F.lit(1)).alias("copies")).select(
        "hdfs_path",
        "first.source", "first.feed", "first.ingest_time_utc", "first.payload_bytes", "first.url",
        "first.partition", "first.offset", "copies",
    )


def late_messages(messages: DataFrame, lateness_s: float = 600) -> DataFrame:
    """Messages (repeats included) whose broker time is more than ``lateness_s`` after the snapshot."""
    ingest_ts = iso_instant(F.col("ingest_time_utc"))
    return (
        messages.withColumn("ingest_ts", ingest_ts)
        .where(F.col("ingest_ts").isNotNull())
        .withColumn("lag_s", seconds_between(F.col("ingest_ts"), F.col("broker_ts")))
        .where(F.col("lag_s") > F.lit(float(lateness_s)))
        .select("partition", "offset", "hdfs_path", "ingest_ts", "broker_ts", "lag_s")
    )


def manifest_hourly_volume(manifest_rows: DataFrame) -> DataFrame:
    """Files and bytes per source and UTC hour of ``ingest_time_utc``; unreadable times skipped."""
    ts = iso_instant(F.col("ingest_time_utc"))
    return (
        manifest_rows.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
        .withColumns(hour_keys(F.col("_ts")))
        .groupBy("source", "dt", "hr")
        .agg(F.count(F.lit(1)).alias("files_count"), F.sum("payload_bytes").cast("bigint").alias("total_bytes"))
    )


def reconcile(file_paths: DataFrame, message_paths: DataFrame) -> DataFrame:
    """Paths on exactly one side: ``unannounced`` files and ``missing_file`` messages.

    Written as a union and one aggregation by path instead of a full outer
    join: repeated messages combine map-side and no side is gathered whole.
    """
    sides = file_paths.select(F.col("path"), F.lit(1).alias("f"), F.lit(0).alias("m")).unionByName(
        message_paths.select(F.col("hdfs_path").alias("path"), F.lit(0).alias("f"), F.lit(1).alias("m"))
    )
    seen = sides.groupBy("path").agg(F.max("f").alias("f"), F.max("m").alias("m"))
    return seen.where(F.col("f") != F.col("m")).select(
        "path", F.when(F.col("f") == 1, F.lit("unannounced")).otherwise(F.lit("missing_file")).alias("status")
    )
