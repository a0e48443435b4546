"""Publishing manifest messages to the manifest topic.

Messages are unkeyed UTF-8 JSON. ``KafkaTopic`` uses Spark's Kafka sink with
``acks=all``: a message the brokers do not acknowledge fails its task and so
the job. ``TextTopic`` is the offline stand-in, a folder of text files whose
job commit is the acknowledgement.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    topic: str

    def send(self, messages: DataFrame) -> None:
        (
            messages.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .option("topic", self.topic)
            .option("kafka.acks", "all")
            .option("kafka.enable.idempotence", "true")
            .save()
        )


@dataclass(frozen=True)
class TextTopic:
    path: str

    def send(self, messages: DataFrame) -> None:
        messages.select("value").write.mode("append").text(self.path)


def publish(messages: DataFrame, topic) -> None:
    """Send every message; returns only after all are acknowledged (or raises)."""
    topic.send(messages)
