"""Snapshots as delivered: one row per message, the whole response as one JSON string.

A snapshot can be delivered more than once; copies are identical rows with the
same ``snapshot_id``. Jobs never shuffle payloads to remove copies. Each row
instead carries its position in storage (``copy_file``, ``copy_row``), the
payload is parsed and flattened in the scan stage, and the few extra copies
are removed from the narrow results with ``drop_extra_copies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitlake.functions.times import hour_keys
from transitlake.sources.tables import read_table

# The part of a SIRI ServiceDelivery the jobs read. Everything else in the
# document is skipped by the parser. Journey references are variants, which
# keep their JSON type: an object ``{"value": id}`` or a bare id. A field whose
# type does not match (a bare string where a list is expected) reads as NULL.
_MONITORED_JOURNEY = (
    "struct<LineRef: struct<value: string>, VehicleMode: array<string>, DatedVehicleJourneyRef: variant>"
)
_ESTIMATED_CALL = (
    "struct<Order: bigint, StopPointRef: struct<value: string>, AimedDepartureTime: string, "
    "ExpectedDepartureTime: string, DepartureStatus: string>"
)
_ESTIMATED_JOURNEY = (
    "struct<LineRef: struct<value: string>, VehicleMode: array<string>, DatedVehicleJourneyRef: variant, "
    f"EstimatedCalls: struct<EstimatedCall: array<{_ESTIMATED_CALL}>>>"
)
def _envelope(estimated_journey: str, monitored: bool = True) -> str:
    branches = []
    if monitored:
        branches += [
            f"VehicleMonitoringDelivery: array<struct<VehicleActivity: array<struct<MonitoredVehicleJourney: {_MONITORED_JOURNEY}>>>>",
            f"StopMonitoringDelivery: array<struct<MonitoredStopVisit: array<struct<MonitoredVehicleJourney: {_MONITORED_JOURNEY}>>>>",
        ]
    branches.append(
        "EstimatedTimetableDelivery: array<struct<EstimatedJourneyVersionFrame: array<struct<"
        f"EstimatedVehicleJourney: array<{estimated_journey}>>>>>"
    )
    return f"Siri struct<ServiceDelivery: struct<{', '.join(branches)}>>"


# Everything the jobs read; per-snapshot record counts use it.
ENVELOPE_SCHEMA = _envelope(_ESTIMATED_JOURNEY)
# Journey records only: the stop calls, most of an estimated-timetable
# document, are skipped by the parser.
RECORDS_SCHEMA = _envelope(_MONITORED_JOURNEY)
# Estimated calls only: the monitoring branches are skipped.
CALLS_SCHEMA = _envelope(_ESTIMATED_JOURNEY, monitored=False)

# Only the list structure, for counting entries; every journey's fields are skipped.
COUNTS_SCHEMA = (
    "Siri struct<ServiceDelivery: struct<"
    "VehicleMonitoringDelivery: array<struct<VehicleActivity: array<struct<>>>>, "
    "StopMonitoringDelivery: array<struct<MonitoredStopVisit: array<struct<>>>>, "
    "EstimatedTimetableDelivery: array<struct<EstimatedJourneyVersionFrame: array<struct<"
    "EstimatedVehicleJourney: array<struct<EstimatedCalls: struct<EstimatedCall: array<struct<>>>>>>>>>"
    ">>"
)

# Only whether each branch is there. Anything but JSON null can be read as text.
PRESENCE_SCHEMA = (
    "Siri struct<ServiceDelivery: struct<VehicleMonitoringDelivery: string, "
    "StopMonitoringDelivery: string, EstimatedTimetableDelivery: string>>"
)

BRANCHES = {
    "VM": "VehicleMonitoringDelivery",
    "SM": "StopMonitoringDelivery",
    "ET": "EstimatedTimetableDelivery",
}

# Above this many extra copies the copy filter is joined without a broadcast.
MAX_BROADCAST_COPIES = 250_000


def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``feed_snapshots`` with hour keys of ``ingest_ts`` and each row's storage position."""
    df = read_table(spark, tables_dir, "feed_snapshots")
    return with_copy_position(df).withColumns(hour_keys(F.col("ingest_ts")))


def with_copy_position(df: DataFrame) -> DataFrame:
    """Add where each row is stored, which tells identical copies apart."""
    return df.withColumns({
        "copy_file": F.col("_metadata.file_path"),
        "copy_row": F.col("_metadata.row_index"),
    })


def extra_copies(snapshots: DataFrame) -> DataFrame:
    """Storage positions of every copy but the first of each ``snapshot_id`` (narrow columns only)."""
    order = Window.partitionBy("snapshot_id").orderBy("copy_file", "copy_row")
    return (
        snapshots.select("snapshot_id", "copy_file", "copy_row")
        .withColumn("copy_number", F.row_number().over(order))
        .where(F.col("copy_number") > 1)
        .select("copy_file", "copy_row")
    )


def drop_extra_copies(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Keep rows derived from the first copy of each snapshot.

    ``rows`` carry ``copy_file`` and ``copy_row`` of the snapshot they came
    from. The extra copies are counted first; a bounded number is broadcast so
    the filter runs in the scan stage, otherwise the narrow rows are shuffled.
    """
    extras = extra_copies(snapshots)
    if extras.count() <= MAX_BROADCAST_COPIES:
        extras = F.broadcast(extras)
    return rows.join(extras, ["copy_file", "copy_row"], "left_anti")


def wrapped(payload: Column) -> Column:
    """The payload as the first field of an object that ends with a sentinel field.

    Spark's JSON reader stops after the first value, so text after it would go
    unnoticed. In the wrapper, truncation fails the whole record, and trailing
    text or an extra closing bracket ends the object before the sentinel.
    """
    return F.concat(F.lit('{"v":'), payload, F.lit(',"sentinel":1}'))


def with_document(snapshots: DataFrame, schema: str = ENVELOPE_SCHEMA) -> DataFrame:
    """Add ``doc``, the payload decoded with one of the narrow schemas.

    A payload that isn't exactly one JSON value gives NULL. Fields of the wrong
    JSON type read as NULL without losing their siblings. What the parser gives
    is a column of its own: an expression would be parsed again for each use.
    """
    read = snapshots.withColumn("_read", F.from_json(wrapped(F.col("payload")), f"v struct<{schema}>, sentinel int"))
    return read.withColumn("doc", F.when(F.col("_read.sentinel") == 1, F.col("_read.v"))).drop("_read")
