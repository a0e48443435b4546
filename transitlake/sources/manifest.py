"""Manifest messages: one small JSON pointer per stored snapshot, read from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.tables import read_table

MESSAGE_FIELDS = ["source", "feed", "ingest_time_utc", "payload_bytes", "hdfs_path", "url"]


def read_manifest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a Kafka source gives it: topic, partition, offset, timestamp, key, value."""
    return read_table(spark, tables_dir, "manifest_events")


def stream_manifest_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                          starting_offsets: str = "earliest") -> DataFrame:
    """The manifest topic read live with Spark's Kafka source (needs the Kafka connector).

    Gives the same columns as the stored ``manifest_events`` table, with the
    value decoded as UTF-8 text, so every manifest job can read either.
    """
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return stream.select("topic", "partition", "offset", "timestamp", "key",
                         F.col("value").cast("string").alias("value"))


def parse_messages(events: DataFrame) -> DataFrame:
    """Manifest messages with their fields; heartbeats and non-JSON text are dropped.

    A message is one JSON object with a string ``hdfs_path``. ``payload_bytes``
    sent as text is read as a number; a missing ``url`` is NULL.
    """
    # As the only element of a list, a message can't be followed by other text.
    message = F.try_parse_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]")))
    field = lambda name, kind="string": F.try_variant_get("_message", f"$[0].{name}", kind)
    alone = F.try_variant_get("_message", "$[1]", "variant").isNull()
    return (
        events.withColumn("_message", message)
        .where(alone & (F.schema_of_variant(field("hdfs_path", "variant")) == "STRING"))
        .select(
            "topic", "partition", "offset", F.col("timestamp").alias("broker_ts"),
            field("hdfs_path").alias("hdfs_path"),
            field("source").alias("source"),
            field("feed").alias("feed"),
            field("ingest_time_utc").alias("ingest_time_utc"),
            F.trim(field("payload_bytes")).try_cast("bigint").alias("payload_bytes"),
            field("url").alias("url"),
        )
    )
