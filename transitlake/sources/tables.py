"""The stored tables, one Parquet dataset per name under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("poll_log", "feed_snapshots", "zone_files", "manifest_events", "vehicle_records")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))

