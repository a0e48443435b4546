"""Shared plumbing: reading a stored table as a stream and draining a query."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of one table as they arrive in ``tables_dir``: ``<name>*.parquet``, or files in folders so named."""
    stored = f"{tables_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(stored).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stored)


def drain(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Run ``handle_batch`` on every micro-batch; with ``available_now`` stop once caught up.

    Otherwise the stream keeps running, with a micro-batch every minute, until the returned query is stopped.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
