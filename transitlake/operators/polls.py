"""Collection attempts: health points, failure kinds and hourly outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.lineproto import encode_point, epoch_nanos
from transitlake.functions.times import hour_keys, millis_between

HEALTH_FIELDS = ["payload_bytes", "fetch_ms", "hdfs_ms", "total_ms", "kafka_partition", "kafka_offset", "success"]
# Fields written to the metric store for each attempt (total_ms stays in the table).
HEALTH_POINT_FIELDS = ["fetch_ms", "hdfs_ms", "kafka_offset", "kafka_partition", "payload_bytes", "success"]

HTTP_ERROR = "HTTPError"
STORAGE_ERROR = "CalledProcessError"
HTTP_BODY_CHARS = 300


def health_points(polls: DataFrame) -> DataFrame:
    """One ``pipeline_health`` row per attempt: sizes, stage latencies, manifest position, success."""
    return polls.select(
        "poll_id",
        F.col("started_ts").alias("time"),
        "source",
        "feed",
        F.col("payload_bytes").cast("bigint").alias("payload_bytes"),
        millis_between(F.col("started_ts"), F.col("fetched_ts")).alias("fetch_ms"),
        millis_between(F.col("store_start_ts"), F.col("stored_ts")).alias("hdfs_ms"),
        millis_between(F.col("started_ts"), F.col("finished_ts")).alias("total_ms"),
        F.col("kafka_partition").cast("int").alias("kafka_partition"),
        F.col("kafka_offset").cast("bigint").alias("kafka_offset"),
        F.when(F.col("error_class").isNull(), 1).otherwise(0).cast("int").alias("success"),
    )


def health_line_protocol(health: DataFrame) -> DataFrame:
    """Each health row as one line: tags feed and source, integer fields, nanosecond time."""
    tags = F.create_map(F.lit("feed"), F.col("feed"), F.lit("source"), F.col("source"))
    fields = F.create_map(*[x for f in HEALTH_POINT_FIELDS for x in (F.lit(f), F.col(f).cast("bigint"))])
    return health.select(
        "poll_id",
        encode_point(F.lit("pipeline_health"), tags, fields, epoch_nanos(F.col("time"))).alias("line_protocol"),
    )


def failure_kind(error_class):
    return (
        F.when(error_class == HTTP_ERROR, "http")
        .when(error_class == STORAGE_ERROR, "hdfs")
        .otherwise("other")
    )


def classify_failures(polls: DataFrame) -> DataFrame:
    """Failed attempts labelled http, hdfs or other, with the HTTP status and body start."""
    kind = failure_kind(F.col("error_class"))
    is_http = kind == "http"
    return polls.where(F.col("error_class").isNotNull()).select(
        "poll_id",
        "started_ts",
        kind.alias("kind"),
        "error_class",
        F.when(is_http, F.col("http_status")).cast("int").alias("http_status"),
        F.when(is_http, F.substring(F.col("error_text"), 1, HTTP_BODY_CHARS)).alias("body"),
    )


def hourly_outcomes(polls: DataFrame) -> DataFrame:
    """Attempts, successes and failures by kind per source and UTC hour of the poll start."""
    err = F.col("error_class")
    kind = failure_kind(err)

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return polls.withColumns(hour_keys(F.col("started_ts"))).groupBy("source", "dt", "hr").agg(
        F.count(F.lit(1)).alias("attempts"),
        count_if(err.isNull()).alias("successes"),
        count_if(err.isNotNull() & (kind == "http")).alias("http_errors"),
        count_if(err.isNotNull() & (kind == "hdfs")).alias("hdfs_errors"),
        count_if(err.isNotNull() & (kind == "other")).alias("other_errors"),
    )


def hourly_poll_latency(health: DataFrame) -> DataFrame:
    """Per source and UTC hour of successful polls: count and median / p95 of fetch and total time."""
    ok = health.where(F.col("success") == 1).withColumns(hour_keys(F.col("time")))
    return ok.groupBy("source", "dt", "hr").agg(
        F.count(F.lit(1)).alias("polls"),
        F.percentile("fetch_ms", 0.5).alias("fetch_ms_p50"),
        F.percentile("fetch_ms", 0.95).alias("fetch_ms_p95"),
        F.percentile("total_ms", 0.5).alias("total_ms_p50"),
        F.percentile("total_ms", 0.95).alias("total_ms_p95"),
    )
