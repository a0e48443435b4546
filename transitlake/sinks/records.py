"""A store of journey records that takes each snapshot once, however often it is delivered or announced.

``<table>/records`` holds the records by UTC date, hour and write, and
``<table>/handled`` what each write has dealt with, also snapshots without
records. The latter is one small file, written last: readers leave out records
of a write that has none. A run that broke off is simply repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators.flatten import RECORD_COLUMNS, journey_records
from transitlake.session import new_work_path
from transitlake.sinks.tables import materialize, read_if_exists
from transitlake.sources.snapshots import drop_extra_copies

RECORDS = "snapshot_id bigint, branch string, line string, journey string, modes array<string>, dt string, hr string, write string"
#: Up to so many new snapshots are picked by a literal filter, which the scan of the stored snapshots uses too.
MOST_LITERALS = 10_000


def _handled_schema(wanted: DataFrame) -> str:
    (name, kind), = wanted.dtypes
    return f"{name} {kind}, found boolean, records_count bigint, write string"


def store_new_records(wanted: DataFrame, snapshots: DataFrame, table: str) -> None:
    """Store the records of those ``snapshots`` whose key is in ``wanted`` and that no run has found before.

    ``wanted`` has one column, which identifies stored snapshots. Only the new
    ones are parsed. Keys without a snapshot are remembered as not found, and
    looked for again when a later run asks for them.
    """
    spark, (key,) = wanted.sparkSession, wanted.columns
    handled = read_if_exists(spark, f"{table}/handled", _handled_schema(wanted))
    new = wanted.distinct()
    if handled is not None:
        new = new.join(handled.where("found").select(key), key, "left_anti")
    new = materialize(new, new_work_path(spark, "new-keys"))
    some = [r[0] for r in new.limit(MOST_LITERALS + 1).collect()]
    few = len(some) <= MOST_LITERALS
    chosen = snapshots.where(F.col(key).isin(some)) if few else snapshots
    copy = ("copy_file", "copy_row") if "copy_file" in snapshots.columns else ()
    records = journey_records(chosen, keep=(*copy, *({key} - {"snapshot_id"})), keep_empty=True)
    records = drop_extra_copies(records, chosen).drop(*copy) if copy else records
    records = materialize(records if few else records.join(new, key, "left_semi"), new_work_path(spark, "new-records"))
    counts = records.groupBy(key).agg(F.count("branch").alias("records_count"))
    write = F.lit(uuid.uuid4().hex).alias("write")
    records.where("branch is not null").select(*RECORD_COLUMNS, write).write.partitionBy("dt", "hr", "write").mode("append").parquet(f"{table}/records")
    found = new.join(counts, key, "left").select(
        key, F.col("records_count").isNotNull().alias("found"), F.coalesce("records_count", F.lit(0)).alias("records_count"), write)
    found.coalesce(1).write.partitionBy("write").mode("append").parquet(f"{table}/handled")


def stored_records(spark: SparkSession, table: str) -> DataFrame:
    """The journey records of all complete writes."""
    stored = read_if_exists(spark, f"{table}/records", RECORDS)
    complete = read_if_exists(spark, f"{table}/handled", "found boolean, write string")
    if stored is None or complete is None:
        return spark.createDataFrame([], RECORDS).select(*RECORD_COLUMNS)
    return stored.join(complete.select("write").distinct(), "write", "left_semi").select(*RECORD_COLUMNS)


def handled_keys(spark: SparkSession, table: str, key: str) -> DataFrame:
    """(key, found, records_count) for each key (``name type``) that was asked for."""
    schema = f"{key}, found boolean, records_count bigint, write string"
    stored = read_if_exists(spark, f"{table}/handled", schema)
    stored = spark.createDataFrame([], schema) if stored is None else stored
    return stored.groupBy(key.split()[0]).agg(F.bool_or("found").alias("found"), F.max("records_count").alias("records_count"))
