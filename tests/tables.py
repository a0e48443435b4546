"""Small stored tables built by tests, with the same schemas as the real ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from tests.conftest import tables

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC) if "+" not in text else dt.datetime.fromisoformat(text)


def write_table(spark: SparkSession, folder: str, name: str, rows: list[dict]) -> None:
    """Write ``rows`` as ``<folder>/<name>.parquet`` with the schema of the real table."""
    schema = spark.read.parquet(os.path.join(tables("sf0.001"), f"{name}.parquet")).schema
    ordered = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    spark.createDataFrame(ordered, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))


def flat_path(source: str, day: str, hour: str, stamp: str = "20260302T000000Z") -> str:
    return f"hdfs://nn/data/transit/flat/source={source}/dt={day}/hr={hour}/{source}_{stamp}.json"
