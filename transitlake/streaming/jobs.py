"""Streaming jobs. Each drains its input and returns the stored result table.

Defaults put checkpoints and tables under the session's shared folder; pass
fixed locations to resume a job across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlake.functions.paths import path_date
from transitlake.functions.times import hour_keys, iso_instant, seconds_between
from transitlake.operators import activity, delay, polls, validate, volume
from transitlake.operators.flatten import calls_of, estimated_journeys
from transitlake.plans.poll_jobs import health_point_rows
from transitlake.session import new_work_path, use_utc
from transitlake.sinks.points import FolderStore, write_points
from transitlake.sinks.files import remove_tree, resolve
from transitlake.sinks.rawzone import LANDED_COLUMNS, land_files
from transitlake.sinks.records import handled_keys, store_new_records
from transitlake.sinks.tables import add_by_key, keep_first_by_key, materialize, read_if_exists, replace_by_key, staged_merge, write_partitions
from transitlake.sources.flat import flat_records
from transitlake.sources.manifest import parse_messages
from transitlake.sources.snapshots import CALLS_SCHEMA, read_snapshots, with_document
from transitlake.streaming.common import drain, stream_table


def _locations(spark: SparkSession, name: str, checkpoint: str | None, table: str | None) -> tuple[str, str]:
    use_utc(spark)
    return checkpoint or new_work_path(spark, f"checkpoint-{name}"), resolve(spark, table or new_work_path(spark, name))


def stream_snapshot_landing(spark: SparkSession, tables_dir: str, base: str | None = None,
                            checkpoint: str | None = None, table: str | None = None,
                            max_files_per_trigger: int | None = None,
                            snapshots: DataFrame | None = None) -> DataFrame:
    """Land delivered snapshots in the raw zone as they arrive; one landed row per snapshot.

    Snapshots are read from files of ``feed_snapshots`` arriving in
    ``tables_dir``, or from ``snapshots``, any streaming DataFrame with the
    columns ``snapshot_id, source, ingest_ts, payload`` (e.g. decoded from a
    message topic). Copies in later micro-batches rewrite their own file with
    the same bytes and replace their own row.
    """
    checkpoint, table = _locations(spark, "landed-snapshots", checkpoint, table)
    base = base or new_work_path(spark, "raw-zone")
    schema = "snapshot_id bigint, source string, hr string, stamp string, path string, payload_bytes bigint, dt string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = f"{table}.incoming/batch_id={batch_id}"
        landed = materialize(land_files(batch, base), incoming)
        staged_merge(spark, landed.select(*[c.split()[0] for c in schema.split(", ")]), table, ["dt"],
                     replace_by_key(["snapshot_id"]), batch_id)
        remove_tree(incoming)

    if snapshots is None:
        snapshots = stream_table(spark, tables_dir, "feed_snapshots", max_files_per_trigger)
    drain(snapshots, handle, checkpoint)
    return spark.read.schema(schema).parquet(table).select(*LANDED_COLUMNS)


def stream_hourly_volume(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                         table: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files and bytes per source and path hour, updated as listing rows arrive.

    Each micro-batch is counted on its own and its counts are added into the
    stored table, rewriting only the hours it touches. No streaming state or
    watermark is kept, so a file is counted in its own hour however late it
    arrives, and a dirty path with a far-off hour cannot push others out.
    """
    checkpoint, table = _locations(spark, "hourly-volume", checkpoint, table)
    listing = stream_table(spark, tables_dir, "zone_files", max_files_per_trigger)
    files = volume.snapshot_files(listing, include_empty=False).select("source", "dt", "hr", "length")
    merge = add_by_key(["source", "dt", "hr"], ["files_count", "total_bytes"])
    schema = "source string, hr string, files_count bigint, total_bytes bigint, dt string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = f"{table}.incoming/batch_id={batch_id}"
        counts = materialize(volume.hourly_volume(batch).select("source", "hr", "files_count", "total_bytes", "dt"),
                             incoming)
        staged_merge(spark, counts, table, ["dt", "hr"], merge, batch_id)
        remove_tree(incoming)

    drain(files, handle, checkpoint)
    return spark.read.schema(schema).parquet(table).select("source", "dt", "hr", "files_count", "total_bytes")


def stream_hourly_activity(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                           table: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Observations per valid line and per mode for each path hour, updated as records arrive.

    Each record yields its line row and its mode rows from one ``explode``.
    Every micro-batch is counted on its own and added into the stored table
    by ``(kind, dt, hr, dimension)``, so files arriving days late still count
    in their own hour and no streaming state grows with the hours kept open.
    """
    checkpoint, table = _locations(spark, "hourly-activity", checkpoint, table)
    records = flat_records(stream_table(spark, tables_dir, "vehicle_records", max_files_per_trigger))
    records = records.where(F.col("dt").isNotNull() & F.col("hr").isNotNull())
    rows = activity.dimension_rows(records)
    merge = add_by_key(["kind", "dt", "hr", "dimension"], ["events_count"])
    schema = "kind string, hr string, dimension string, events_count bigint, dt string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = f"{table}.incoming/batch_id={batch_id}"
        counts = materialize(
            batch.groupBy("kind", "dt", "hr", "dimension").agg(F.count(F.lit(1)).alias("events_count"))
            .select("kind", "hr", "dimension", "events_count", "dt"),
            incoming,
        )
        staged_merge(spark, counts, table, ["dt", "hr"], merge, batch_id)
        remove_tree(incoming)

    drain(rows, handle, checkpoint)
    return spark.read.schema(schema).parquet(table).select("kind", "dt", "hr", "dimension", "events_count")


def _snapshot_delays(snapshots: DataFrame) -> DataFrame:
    """Per snapshot row: its hour and its readable call ``delays``, computed inside the row."""
    calls = calls_of(estimated_journeys(F.col("doc")["Siri"]["ServiceDelivery"]["EstimatedTimetableDelivery"]))
    delays = F.filter(
        F.transform(calls, lambda c: seconds_between(iso_instant(c["AimedDepartureTime"]),
                                                     iso_instant(c["ExpectedDepartureTime"]))),
        lambda x: x.isNotNull(),
    )
    return with_document(snapshots, CALLS_SCHEMA).select(
        "snapshot_id", "received_ts", *[v.alias(k) for k, v in hour_keys(F.col("ingest_ts")).items()],
        delays.alias("delays"),
    )


def _snapshot_delay_partials(snapshots: DataFrame) -> DataFrame:
    """Per snapshot row: number and sum of readable call delays."""
    return _snapshot_delays(snapshots).select(
        "snapshot_id", "received_ts", "dt", "hr",
        F.coalesce(F.size("delays"), F.lit(0)).cast("bigint").alias("calls_count"),
        F.aggregate("delays", F.lit(0.0), lambda acc, x: acc + x).alias("delay_sum"),
    )


def stream_hourly_avg_delay(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                            table: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Mean departure delay per UTC hour, updated as snapshots are delivered.

    Each snapshot is reduced in its own row to a call count and delay sum;
    the per-snapshot table is merged by ``snapshot_id``, so a redelivered
    copy replaces its own row however late it comes, and no streaming state
    or watermark can drop a late snapshot. Hourly means are sums over that
    table.
    """
    checkpoint, table = _locations(spark, "snapshot-delays", checkpoint, table)
    unique = _snapshot_delay_partials(stream_table(spark, tables_dir, "feed_snapshots", max_files_per_trigger))
    schema = "snapshot_id bigint, received_ts timestamp, hr string, calls_count bigint, delay_sum double, dt string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = f"{table}.incoming/batch_id={batch_id}"
        partials = materialize(batch.select(*[c.split()[0] for c in schema.split(", ")]), incoming)
        staged_merge(spark, partials, table, ["dt"], replace_by_key(["snapshot_id"]), batch_id)
        remove_tree(incoming)

    drain(unique, handle, checkpoint)
    stored = spark.read.schema(schema).parquet(table)
    return (
        stored.where(F.col("calls_count") > 0)
        .groupBy("dt", "hr")
        .agg(F.sum("calls_count").cast("bigint").alias("calls_count"), F.sum("delay_sum").alias("delay_sum"))
        .select("dt", "hr", "calls_count", (F.col("delay_sum") / F.col("calls_count")).alias("avg_delay_s"))
    )


def stream_hourly_p95_delay(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                            table: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """95th-percentile departure delay per UTC hour, updated as snapshots are delivered.

    Each hour keeps a quantile sketch that later snapshots are merged into, so
    earlier ones are never read again. ``<table>.seen`` lists the snapshots
    counted so far by date and micro-batch, which keeps out copies however
    late they come. It is written before the summaries: a repeated batch
    leaves its own list aside, and so finds the same new snapshots.
    """
    checkpoint, table = _locations(spark, "delay-summaries", checkpoint, table)
    snapshots = _snapshot_delays(stream_table(spark, tables_dir, "feed_snapshots", max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming, new = f"{table}.incoming/batch_id={batch_id}", batch.dropDuplicates(["snapshot_id"])
        seen = read_if_exists(spark, f"{table}.seen", "snapshot_id bigint, dt string, batch bigint")
        if seen is not None:
            new = new.join(seen.where(F.col("batch") != batch_id), ["dt", "snapshot_id"], "left_anti")
        new = materialize(new.select("snapshot_id", "dt", "hr", "delays"), incoming)
        write_partitions(new.select("snapshot_id", "dt", F.lit(batch_id).alias("batch")), f"{table}.seen", ["dt", "batch"])
        summaries = delay.delay_summaries(new.select("dt", "hr", F.explode("delays").alias("delay_s")))
        staged_merge(spark, summaries, table, ["dt", "hr"], delay.add_summaries, batch_id)
        remove_tree(incoming)

    drain(snapshots, handle, checkpoint)
    schema = "calls_count bigint, delays binary, dt string, hr string"
    stored = read_if_exists(spark, table, schema)
    stored = spark.createDataFrame([], schema) if stored is None else stored
    return stored.select("dt", "hr", "calls_count", F.kll_sketch_get_quantile_double("delays", F.lit(0.95)).alias("p95_delay_s"))


MANIFEST_TABLE_SCHEMA = (
    "hdfs_path string, broker_ts timestamp, partition int, offset bigint, source string, feed string, "
    "ingest_time_utc string, payload_bytes bigint, url string, copies bigint, dt string"
)


def manifest_stream_upsert(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                           table: str | None = None, max_files_per_trigger: int | None = None,
                           events: DataFrame | None = None) -> DataFrame:
    """Upsert one manifest row per stored file from the topic; later duplicates only add to ``copies``.

    The topic is read from files of ``manifest_events`` arriving in
    ``tables_dir``, or from ``events``, any streaming DataFrame with the same
    columns (e.g. ``sources.manifest.stream_manifest_topic`` on a live broker).
    """
    checkpoint, table = _locations(spark, "manifest", checkpoint, table)
    if events is None:
        events = stream_table(spark, tables_dir, "manifest_events", max_files_per_trigger)
    messages = parse_messages(events)
    order = ["broker_ts", "partition", "offset"]
    fields = ["source", "feed", "ingest_time_utc", "payload_bytes", "url", "dt"]
    merge = keep_first_by_key(["hdfs_path"], order, fields, "copies")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("dt", path_date(F.col("hdfs_path"))).withColumn("copies", F.lit(1).cast("bigint"))
        incoming = f"{table}.incoming/batch_id={batch_id}"
        first = materialize(
            merge(None, rows.select("hdfs_path", *order, *fields, "copies"))
            .select(*[c.split()[0] for c in MANIFEST_TABLE_SCHEMA.split(", ")]),
            incoming,
        )
        staged_merge(spark, first, table, ["dt"], merge, batch_id)
        remove_tree(incoming)

    drain(messages, handle, checkpoint)
    return spark.read.schema(MANIFEST_TABLE_SCHEMA).parquet(table).select(
        "hdfs_path", "source", "feed", "ingest_time_utc", "payload_bytes", "url", "partition", "offset", "copies")


def _follow_manifest(spark: SparkSession, tables_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None,
                     events: DataFrame | None, snapshots: DataFrame | None, available_now: bool) -> StreamingQuery:
    if events is None:
        events = stream_table(spark, tables_dir, "manifest_events", max_files_per_trigger)
    if snapshots is None:
        snapshots = read_snapshots(spark, tables_dir)
    stored = snapshots.where(F.col("payload").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        store_new_records(batch.select("hdfs_path"), stored, table)

    return drain(parse_messages(events), handle, checkpoint, available_now=available_now)


def start_manifest_ingest(spark: SparkSession, tables_dir: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None,
                          events: DataFrame | None = None, snapshots: DataFrame | None = None) -> StreamingQuery:
    """Keep loading the snapshots that the manifest topic announces until the returned query is stopped.

    Takes the same inputs as ``stream_manifest_ingest``. ``announced_files``
    and ``sinks.records.stored_records`` read what is loaded so far.
    """
    use_utc(spark)
    return _follow_manifest(spark, tables_dir, resolve(spark, table), checkpoint, max_files_per_trigger, events, snapshots, False)


def announced_files(spark: SparkSession, table: str) -> DataFrame:
    """Each announced file with its status, loaded or missing, and its number of journey records."""
    status = F.when(F.col("found"), F.lit("loaded")).otherwise(F.lit("missing"))
    return handled_keys(spark, table, "hdfs_path string").select("hdfs_path", status.alias("status"), "records_count")


def stream_manifest_ingest(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                           table: str | None = None, max_files_per_trigger: int | None = None,
                           events: DataFrame | None = None, snapshots: DataFrame | None = None) -> DataFrame:
    """Load the journey records of each snapshot file that the manifest topic announces, once.

    Messages decide which snapshots are read: those at paths that no earlier
    micro-batch has loaded. A path with nothing stored is reported as missing,
    and tried again if it is announced again. Messages come from files of
    ``manifest_events`` or from ``events`` (e.g. a live topic), snapshots from
    ``feed_snapshots`` or from ``snapshots`` (e.g. ``sources.rawzone.read_raw_snapshots``).
    Returns the status of all announced files once the topic is drained.
    """
    checkpoint, table = _locations(spark, "announced-records", checkpoint, table)
    _follow_manifest(spark, tables_dir, table, checkpoint, max_files_per_trigger, events, snapshots, True)
    return announced_files(spark, table)


HEALTH_TABLE_SCHEMA = (
    "poll_id bigint, time timestamp, source string, feed string, payload_bytes bigint, fetch_ms bigint, "
    "hdfs_ms bigint, total_ms bigint, kafka_partition int, kafka_offset bigint, success int, dt string"
)


def stream_poll_health(spark: SparkSession, tables_dir: str, store=None, checkpoint: str | None = None,
                       table: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Health points per micro-batch of collection attempts, written to the store and kept in a table."""
    checkpoint, table = _locations(spark, "poll-health", checkpoint, table)
    store = store or FolderStore(new_work_path(spark, "metric-store"))
    health = polls.health_points(stream_table(spark, tables_dir, "poll_log", max_files_per_trigger))
    health = health.withColumn("dt", F.date_format(F.col("time"), "yyyy-MM-dd"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = f"{table}.incoming/batch_id={batch_id}"
        rows = materialize(batch, incoming)
        write_points(health_point_rows(rows), store, precision="ns", write_id=f"stream-batch{batch_id}")
        staged_merge(spark, rows, table, ["dt"], replace_by_key(["poll_id"]), batch_id)
        remove_tree(incoming)

    drain(health, handle, checkpoint)
    return spark.read.schema(HEALTH_TABLE_SCHEMA).parquet(table).drop("dt")


PAYLOADS_PER_FILE = 500


def stream_validate_payloads(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                             table: str | None = None, quarantine: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate snapshots as they arrive; decisions go to a table, rejected payloads to quarantine.

    The quarantine is partitioned by reason and micro-batch, so a batch writes
    no more than its own rejected payloads. Copies of a snapshot decided before
    are not stored again. Payloads of valid snapshots are not written at all, and
    those on their way to the quarantine lie in files of few rows, because Spark
    holds thousands of rows of a file in memory at once.
    """
    checkpoint, table = _locations(spark, "payload-decisions", checkpoint, table)
    quarantine = quarantine or new_work_path(spark, "quarantine")
    snaps = stream_table(spark, tables_dir, "feed_snapshots", max_files_per_trigger)
    snaps = validate.with_reason(snaps.withColumns(hour_keys(F.col("ingest_ts"))))
    schema = "snapshot_id bigint, hdfs_path string, valid boolean, reason string, dt string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        incoming = f"{table}.incoming/batch_id={batch_id}"
        payload = F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
        decided = materialize(batch.select("snapshot_id", "hdfs_path", "reason", "dt", payload), incoming, PAYLOADS_PER_FILE)
        decisions = decided.select("snapshot_id", "hdfs_path", F.col("reason").isNull().alias("valid"), "reason", "dt")
        rejected = decided.where(F.col("reason").isNotNull()).dropDuplicates(["snapshot_id"])
        before = read_if_exists(spark, table, schema)
        if before is not None:
            rejected = rejected.join(before.select("snapshot_id"), "snapshot_id", "left_anti")
        # Before the decisions: a repeated batch then finds either none of its own, or all payloads in place.
        write_partitions(rejected.select("snapshot_id", "hdfs_path", "payload", "reason", F.lit(batch_id).alias("batch")), quarantine, ["reason", "batch"])
        staged_merge(spark, decisions, table, ["dt"], replace_by_key(["snapshot_id"]), batch_id)
        remove_tree(incoming)

    drain(snaps, handle, checkpoint)
    return spark.read.schema(schema).parquet(table).select("snapshot_id", "hdfs_path", "valid", "reason")
