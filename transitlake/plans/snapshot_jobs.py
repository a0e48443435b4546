"""Jobs over delivered snapshots (``feed_snapshots``).

Every job parses payloads with a narrow schema in the scan stage and counts
each ``snapshot_id`` once: copies are removed from the narrow results, never
by shuffling payloads. Hours are the UTC hour of ``ingest_ts``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.functions.times import hour_start, seconds_between
from transitlake.operators import activity, delay, flatten, profile, validate
from transitlake.session import new_work_path, use_utc
from transitlake.sinks.points import FolderStore, to_points, write_points
from transitlake.sinks.rawzone import LANDED_COLUMNS, land_files
from transitlake.sinks.records import store_new_records, stored_records
from transitlake.sinks.tables import materialize, read_hours, replace_hours, write_partitions
from transitlake.sources.rawzone import hours_between, read_zone_hours
from transitlake.sources.snapshots import drop_extra_copies, read_snapshots

COPY = ("copy_file", "copy_row")
VALIDATED_SCHEMA = (
    "snapshot_id bigint, hdfs_path string, valid boolean, reason string, source string, feed string, "
    "ingest_ts timestamp, received_ts timestamp, payload string, outcome string, dt string"
)
RECORD_SCHEMA = (
    "snapshot_id bigint, branch string, line string, journey string, modes array<string>, dt string, hr string"
)


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_snapshots(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str, branches=("ET", "VM", "SM")) -> DataFrame:
    snaps = _snapshots(spark, tables_dir)
    records = flatten.journey_records(snaps, branches, keep=COPY)
    return drop_extra_copies(records, snaps).drop(*COPY)


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = _snapshots(spark, tables_dir)
    calls = flatten.estimated_calls(snaps, keep=COPY)
    return drop_extra_copies(calls, snaps).drop(*COPY)


def _branch_job(branch: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _records(spark, tables_dir, (branch,)).select(
            "snapshot_id", "dt", "hr", "line", "journey", "modes")

    return job


flatten_vehicle_monitoring = _branch_job("VM")
flatten_vehicle_monitoring.__doc__ = "One record per VehicleActivity of every snapshot."
flatten_stop_monitoring = _branch_job("SM")
flatten_stop_monitoring.__doc__ = "One record per MonitoredStopVisit of every snapshot."
flatten_estimated_timetable = _branch_job("ET")
flatten_estimated_timetable.__doc__ = "One record per EstimatedVehicleJourney of every snapshot."


def flatten_estimated_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per EstimatedCall of every estimated vehicle journey."""
    return _calls(spark, tables_dir).select(*flatten.CALL_COLUMNS)


def materialize_journey_records(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Flatten all branches once and store the records partitioned by dt and hr.

    Rerunning replaces only the hour partitions it writes. Later queries read
    this table instead of parsing snapshots again.
    """
    output = output or new_work_path(spark, "journey-records")
    records = _records(spark, tables_dir)
    write_partitions(records.select("snapshot_id", "branch", "line", "journey", "modes", "dt", "hr"),
                     output, ["dt", "hr"])
    stored = spark.read.schema(RECORD_SCHEMA).parquet(output)
    return stored.select(*flatten.RECORD_COLUMNS)


def line_hourly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journey observations per valid line per UTC hour, from all three branches."""
    return activity.line_hourly_events(_records(spark, tables_dir))


def line_hourly_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct journeys per valid line per UTC hour; both forms of a journey reference are one id."""
    return activity.line_hourly_journeys(_records(spark, tables_dir))


def mode_hourly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mode rows per UTC hour: a two-mode record counts under both, missing modes under UNKNOWN."""
    return activity.mode_hourly_events(_records(spark, tables_dir))


def mode_hourly_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-mode observation counts under the name the dashboards use, ``journeys_count``."""
    return activity.mode_hourly_journeys(_records(spark, tables_dir))


def mode_hourly_distinct_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct journeys among each hour's mode rows."""
    return activity.mode_hourly_distinct_journeys(_records(spark, tables_dir))


def top_lines_per_hour(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest lines of each hour by observations; the flagship dashboard query."""
    counts = activity.line_hourly_events(_records(spark, tables_dir))
    return activity.top_per_hour(counts, "events_count", n)


def top_lines_by_journeys(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` lines with the most distinct journeys in each UTC hour."""
    counts = activity.line_hourly_journeys(_records(spark, tables_dir))
    return activity.top_per_hour(counts, "journeys_count", n)


def journey_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and journey: how many snapshots saw it and how many records it has."""
    return activity.journey_sightings(_records(spark, tables_dir))


def journey_observed_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per journey: first and last snapshot time that saw it, hours between, snapshots and records.

    A trip stays in the feed while it runs, so a span of a few hours is a
    running trip and a much longer one points at a stale or reused id.
    """
    snaps = _snapshots(spark, tables_dir)
    records = flatten.journey_records(snaps, keep=COPY + ("ingest_ts",))
    records = drop_extra_copies(records, snaps).where(F.col("journey").isNotNull())
    spans = records.groupBy("journey").agg(
        F.min("ingest_ts").alias("first_seen"),
        F.max("ingest_ts").alias("last_seen"),
        F.count_distinct("snapshot_id").alias("snapshots_count"),
        F.count(F.lit(1)).alias("observations"),
    )
    return spans.withColumn("span_hours", seconds_between(F.col("first_seen"), F.col("last_seen")) / F.lit(3600.0))


def hourly_avg_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and mean departure delay (expected minus aimed, seconds) per UTC hour."""
    return delay.hourly_avg_delay(delay.call_delays(_calls(spark, tables_dir)))


def hourly_p95_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 95th-percentile departure delay per UTC hour, interpolated."""
    return delay.hourly_p95_delay(delay.call_delays(_calls(spark, tables_dir)))


def line_hourly_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and p95 departure delay per valid line and UTC hour."""
    return delay.line_hourly_delay(delay.call_delays(_calls(spark, tables_dir)))


def stop_hourly_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and p95 departure delay per stop (StopPointRef) and UTC hour."""
    return delay.stop_hourly_delay(delay.call_delays(_calls(spark, tables_dir)))


def approx_hourly_p95_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p95 per hour from the counts of each delay, for hours with more calls than one task should hold."""
    return delay.approx_hourly_p95_delay(delay.call_delays(_calls(spark, tables_dir))).select(
        "dt", "hr", "calls_count", "p95_delay_s")


def delay_hourly_metrics(spark: SparkSession, tables_dir: str, store=None, source_tag: str = "all",
                         feed_tag: str = "all") -> DataFrame:
    """Mean and p95 delay per hour, written as one ``pt_delay_hourly`` point per hour."""
    metrics = delay.hourly_delay_metrics(delay.call_delays(_calls(spark, tables_dir)))
    stored = materialize(metrics.select("dt", "hr", "calls_count", "avg_delay_s", "p95_delay_s", "time"),
                         new_work_path(spark, "delay-metrics"))
    points = to_points(stored, "pt_delay_hourly",
                       {"source": source_tag, "feed": feed_tag, "dt": F.col("dt"), "hr": F.col("hr")},
                       ["calls_count"], float_fields=["avg_delay_s", "p95_delay_s"])
    write_points(points, store or FolderStore(new_work_path(spark, "metric-store")))
    return stored


def line_mode_hourly_metrics(spark: SparkSession, tables_dir: str, store=None, source_tag: str = "all",
                             feed_tag: str = "all", top_n: int = 10) -> DataFrame:
    """``pt_line_hourly`` points: distinct journeys per line and mode rows per mode, per hour.

    One aggregation over the records gives, per hour and line or mode, both
    the observations and the distinct journeys; it is stored once and feeds
    the line points, the mode points (observations, as the dashboards have
    always counted modes) and the top lines of each hour (written as
    ``pt_top_lines_hourly``).
    """
    counts = materialize(activity.hourly_dimension_counts(_records(spark, tables_dir)),
                         new_work_path(spark, "line-mode-counts"))
    write_points(_line_mode_points(counts, source_tag, feed_tag, top_n), store or FolderStore(new_work_path(spark, "metric-store")))
    return _line_mode_rows(counts)


def _line_mode_rows(counts: DataFrame) -> DataFrame:
    """Distinct journeys of each line, and observations of each mode."""
    journeys = F.when(F.col("kind") == "line", F.col("distinct_journeys")).otherwise(F.col("events_count"))
    return counts.select("kind", "dt", "hr", "dimension", journeys.alias("journeys_count"), hour_start(F.col("dt"), F.col("hr")).alias("time"))


def _line_mode_points(counts: DataFrame, source_tag: str, feed_tag: str, top_n: int) -> DataFrame:
    tags = {"source": source_tag, "feed": feed_tag, "dt": F.col("dt"), "hr": F.col("hr")}
    named = _line_mode_rows(counts).where(F.col("dimension") != "")  # a point needs its line or mode
    points = to_points(named, "pt_line_hourly",
                       {**tags, "line": F.when(F.col("kind") == "line", F.col("dimension")),
                        "mode": F.when(F.col("kind") == "mode", F.col("dimension"))},
                       ["journeys_count"])
    lines = counts.where(F.col("kind") == "line").select(
        "dt", "hr", F.col("dimension").alias("line"), "events_count",
        F.col("distinct_journeys").alias("journeys_count"))
    top = activity.top_per_hour(lines, "events_count", top_n).withColumn("time", hour_start(F.col("dt"), F.col("hr")))
    top_points = to_points(top, "pt_top_lines_hourly", {**tags, "line": F.col("line")},
                           ["events_count", "journeys_count"])
    return points.unionByName(top_points)


LINE_MODE_SCHEMA = "kind string, dimension string, journeys_count bigint, time timestamp, dt string, hr string"


def backfill_line_mode_metrics(spark: SparkSession, base: str, table: str, since: datetime | None = None,
                               until: datetime | None = None, store=None, source_tag: str = "all",
                               feed_tag: str = "all", top_n: int = 10) -> DataFrame:
    """Recompute the line and mode metrics of a range of hours from the raw zone at ``base``.

    ``since`` (included) and ``until`` (excluded) are UTC hours; without them
    every hour counts. Only folders in the range are read, and only its hours
    are replaced in the stored ``table``, also those that have no files any
    more. The range's points go to the metric store. Returns all stored metrics.
    """
    chosen = hours_between(since, until)
    records = flatten.journey_records(read_zone_hours(use_utc(spark), base, chosen))
    counts = materialize(activity.hourly_dimension_counts(records).where(F.col("dimension") != ""), new_work_path(spark, "range-counts"))
    write_points(_line_mode_points(counts, source_tag, feed_tag, top_n), store or FolderStore(new_work_path(spark, "metric-store")))
    replace_hours(_line_mode_rows(counts), table, LINE_MODE_SCHEMA, chosen)
    return read_hours(spark, table, LINE_MODE_SCHEMA, "kind").select("kind", "dt", "hr", "dimension", "journeys_count", "time")


def refresh_journey_records(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Keep the stored journey records current, one UTC day of deliveries at a time.

    Each snapshot is parsed by the first run that sees it; later deliveries
    add nothing. A late snapshot adds files to its hour and leaves the stored
    ones alone. Passing the same ``table`` again handles only what is new.
    """
    table = table or new_work_path(spark, "refreshed-records")
    snaps = _snapshots(spark, tables_dir)
    day = F.to_date("received_ts")
    for (start,) in snaps.select(day.alias("day")).distinct().orderBy("day").collect():
        # A range of times, unlike a date computed from them, lets the scan skip other days.
        batch = snaps.where((F.col("received_ts") >= F.lit(start)) & (F.col("received_ts") < F.lit(start + timedelta(days=1))))
        store_new_records(batch.select("snapshot_id"), batch, table)
    return stored_records(spark, table)


def branch_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct snapshots carry each delivery branch (present and not JSON null)."""
    return profile.branch_presence(profile.branch_flags(_snapshots(spark, tables_dir)))


def snapshot_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct snapshot: parsed flag and record counts per branch and of calls."""
    counts = flatten.record_counts(_snapshots(spark, tables_dir).select("snapshot_id", "payload"))
    return counts.drop("payload").dropDuplicates(["snapshot_id"]).select(
        "snapshot_id", "parsed", "vm_records", "sm_records", "et_records", "calls")


def snapshot_field_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each JSON key path of the snapshots and how many snapshots contain it."""
    return profile.field_path_counts(profile.field_types(_snapshots(spark, tables_dir)))


def schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each field path with its inferred type, the JSON types seen and its document count."""
    return profile.schema_profile(profile.field_types(_snapshots(spark, tables_dir)))


def probe_snapshot_schema(spark: SparkSession, tables_dir: str, samples: int = 5) -> DataFrame:
    """What an operator checks first: field types, branch presence and a few sample journeys.

    Rows are ``(section, name, value, detail)``: ``schema`` rows per field path,
    ``branch`` rows with document counts, and ``sample`` rows with the first
    ``samples`` journeys of each branch (by snapshot and line).
    """
    snaps = _snapshots(spark, tables_dir)
    types = materialize(profile.field_types(snaps), new_work_path(spark, "probe-types"))
    schema_rows = profile.schema_profile(types).select(
        F.lit("schema").alias("section"), F.col("field_path").alias("name"),
        F.col("inferred_type").alias("value"), F.col("docs_count").cast("string").alias("detail"))
    presence = profile.branch_presence(profile.branch_flags(snaps))
    branch_rows = presence.select(F.explode(F.create_map(
        F.lit("VehicleMonitoringDelivery"), F.col("vmd_count"),
        F.lit("StopMonitoringDelivery"), F.col("smd_count"),
        F.lit("EstimatedTimetableDelivery"), F.col("etd_count"))).alias("name", "count")).select(
        F.lit("branch").alias("section"), "name", F.col("count").cast("string").alias("value"),
        F.lit(None).cast("string").alias("detail"))
    records = flatten.journey_records(snaps)
    order = Window.partitionBy("branch").orderBy("snapshot_id", "line", "journey")
    sample_rows = (
        records.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= samples)
        .select(F.lit("sample").alias("section"), F.col("branch").alias("name"),
                F.col("line").alias("value"),
                F.to_json(F.struct("journey", "modes")).alias("detail"))
    )
    return schema_rows.unionByName(branch_rows).unionByName(sample_rows)


def validate_snapshot_payloads(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One decision per distinct snapshot; valid ones go onward, rejected ones to quarantine.

    The reason is computed in the scan stage and every distinct snapshot is
    written once, routed by outcome: ``<output>/outcome=valid`` holds the
    snapshots that go onward, ``<output>/outcome=quarantine`` the rejected
    ones with their reason, both partitioned by ``dt``. The decisions are read
    back from that table (only the narrow columns), so payloads are parsed
    once and never shuffled.
    """
    output = output or new_work_path(spark, "validated-snapshots")
    snaps = _snapshots(spark, tables_dir)
    decided = validate.validate_payloads(snaps, keep=COPY + ("source", "feed", "ingest_ts", "received_ts",
                                                             "payload", "dt"))
    routed = drop_extra_copies(decided, snaps).drop(*COPY).withColumn(
        "outcome", F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("quarantine")))
    write_partitions(routed, output, ["outcome", "dt"])
    stored = spark.read.schema(VALIDATED_SCHEMA).parquet(output)
    return stored.select("snapshot_id", "hdfs_path", "valid", "reason")


def land_raw_snapshots(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Land each snapshot with a payload as one file in its UTC hour of the raw zone.

    Landing again replaces the same files; copies of a snapshot write the
    same bytes to the same path, and the result lists each snapshot once.
    """
    base = base or new_work_path(spark, "raw-zone")
    snaps = _snapshots(spark, tables_dir)
    landed = materialize(land_files(snaps, base), new_work_path(spark, "landed"))
    return landed.dropDuplicates(["snapshot_id"]).select(*LANDED_COLUMNS)


def late_snapshot_deliveries(spark: SparkSession, tables_dir: str, lateness_s: float = 600) -> DataFrame:
    """Snapshots whose first delivery came more than ``lateness_s`` after they were taken."""
    snaps = _snapshots(spark, tables_dir).select("snapshot_id", "ingest_ts", "received_ts")
    first = snaps.groupBy("snapshot_id").agg(F.min("ingest_ts").alias("ingest_ts"),
                                              F.min("received_ts").alias("received_ts"))
    lag = first.withColumn("lag_s", seconds_between(F.col("ingest_ts"), F.col("received_ts")))
    return lag.where(F.col("lag_s") > F.lit(float(lateness_s)))
