"""Jobs that compare what different routes and stages of the feed hold."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions.times import hour_keys
from transitlake.operators import activity, flatten, outages, volume
from transitlake.operators.ordering import newest_first
from transitlake.session import use_utc
from transitlake.sources.flat import flat_records, read_vehicle_records
from transitlake.sources.manifest import parse_messages, read_manifest_events
from transitlake.sources.rawzone import read_listing
from transitlake.sources.snapshots import read_snapshots
from transitlake.sources.tables import read_table

STAGES = ["attempts", "stored_files", "announced_files", "delivered_snapshots", "journey_records"]


def feed_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken run of failed collection attempts of a source, with its start, recovery and length."""
    return outages.feed_outages(read_table(use_utc(spark), tables_dir, "poll_log"))


def feed_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many snapshots were polled, stored, announced and delivered per source and hour, newest first.

    The stages are counted apart, each combined before its shuffle, and the
    counts are put side by side with one union and aggregation.
    """
    use_utc(spark)
    key = ["source", "dt", "hr"]
    one = lambda name: F.lit(1).cast("bigint").alias(name)
    attempts = read_table(spark, tables_dir, "poll_log").select("source", *(v.alias(k) for k, v in hour_keys(F.col("started_ts")).items()), one("attempts"))
    stored = volume.listed_files(read_listing(spark, tables_dir)).select(*key, one("stored_files"))
    messages = parse_messages(read_manifest_events(spark, tables_dir)).select(F.col("hdfs_path").alias("path")).distinct()
    announced = volume.listed_files(messages).select(*key, one("announced_files"))
    records = F.col("vm_records") + F.col("sm_records") + F.col("et_records")
    delivered = flatten.record_counts(read_snapshots(spark, tables_dir).select("snapshot_id", *key, "payload")).groupBy("snapshot_id").agg(
        *(F.min(c).alias(c) for c in key), F.max(records).alias("journey_records")).select(*key, one("delivered_snapshots"), "journey_records")
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (attempts, stored, announced, delivered))
    return newest_first(rows.groupBy(*key).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in STAGES)))


def flat_route_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct journeys per line and hour on the snapshot route, on the flat route, and on both.

    Every journey is marked with the sides that have it, in one union and
    aggregation by (hour, line, journey); details are never joined.
    """
    use_utc(spark)
    key = ["dt", "hr", "line"]
    flat = activity.with_hour_keys_only(flat_records(read_vehicle_records(spark, tables_dir)))
    # Copies of a snapshot report the same journeys, so they need not be removed.
    sides = [activity.valid_lines(rows).where("journey is not null").select(*key, "journey", F.lit(side == 0).alias("snapshot"), F.lit(side == 1).alias("flat"))
             for side, rows in enumerate((flatten.journey_records(read_snapshots(spark, tables_dir)), flat))]
    journeys = sides[0].unionByName(sides[1]).groupBy(*key, "journey").agg(F.max("snapshot").alias("snapshot"), F.max("flat").alias("flat"))
    return journeys.groupBy(*key).agg(
        F.count_if("snapshot").alias("snapshot_journeys"), F.count_if("flat").alias("flat_journeys"), F.count_if(F.col("snapshot") & F.col("flat")).alias("shared_journeys"))
