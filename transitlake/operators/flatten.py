"""Flatten SIRI snapshots into journey records and estimated calls.

A snapshot holds up to three branches, each a list of deliveries:

* VM: ``VehicleMonitoringDelivery[].VehicleActivity[].MonitoredVehicleJourney``
* SM: ``StopMonitoringDelivery[].MonitoredStopVisit[].MonitoredVehicleJourney``
* ET: ``EstimatedTimetableDelivery[].EstimatedJourneyVersionFrame[].EstimatedVehicleJourney[]``

Every level is flattened with higher-order functions inside the row, so a
missing, ``null`` or empty ``{}`` delivery contributes an empty list and never
hides its siblings, and the whole document is unnested by one ``explode`` in
the scan stage. A payload that does not decode adds no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.journeys import journey_id
from transitlake.functions.times import iso_instant
from transitlake.sources.snapshots import CALLS_SCHEMA, COUNTS_SCHEMA, RECORDS_SCHEMA, with_document

RECORD_COLUMNS = ["snapshot_id", "dt", "hr", "branch", "line", "journey", "modes"]
CALL_COLUMNS = ["snapshot_id", "dt", "hr", "line", "journey", "call_order", "aimed_ts", "expected_ts", "status"]


def _items(array: Column) -> Column:
    """An array, or an empty one where the JSON had NULL or nothing."""
    return F.coalesce(array, F.array())


def _record(branch: str, journey: Column) -> Column:
    return F.struct(
        F.lit(branch).alias("branch"),
        journey["LineRef"]["value"].alias("line"),
        journey["DatedVehicleJourneyRef"].alias("journey_ref"),
        journey["VehicleMode"].alias("modes"),
    )


def _monitored(deliveries: Column, visits: str, branch: str) -> Column:
    return F.flatten(F.transform(
        _items(deliveries),
        lambda d: F.transform(_items(d[visits]), lambda v: _record(branch, v["MonitoredVehicleJourney"])),
    ))


def estimated_journeys(deliveries: Column) -> Column:
    """All EstimatedVehicleJourney entries of every delivery and frame."""
    return F.flatten(F.transform(
        _items(deliveries),
        lambda d: F.flatten(F.transform(_items(d["EstimatedJourneyVersionFrame"]),
                                        lambda f: _items(f["EstimatedVehicleJourney"]))),
    ))


def calls_of(journeys: Column) -> Column:
    """The EstimatedCall entries of all journeys in a list."""
    return F.flatten(F.transform(journeys, lambda j: _items(j["EstimatedCalls"]["EstimatedCall"])))


def branch_records(doc: Column, branch: str) -> Column:
    """Array of ``(branch, line, journey_ref, modes)`` for one branch of a parsed document."""
    sd = doc["Siri"]["ServiceDelivery"]
    if branch == "VM":
        return _monitored(sd["VehicleMonitoringDelivery"], "VehicleActivity", "VM")
    if branch == "SM":
        return _monitored(sd["StopMonitoringDelivery"], "MonitoredStopVisit", "SM")
    if branch == "ET":
        return F.transform(estimated_journeys(sd["EstimatedTimetableDelivery"]), lambda j: _record("ET", j))
    raise ValueError(f"unknown branch {branch!r}")


def all_records(doc: Column, branches=("ET", "VM", "SM")) -> Column:
    return F.concat(*[branch_records(doc, b) for b in branches])


def journey_records(snapshots: DataFrame, branches=("ET", "VM", "SM"), keep=(), keep_empty: bool = False) -> DataFrame:
    """One row per journey record of the given branches.

    ``snapshots`` needs ``payload``, ``snapshot_id``, ``dt`` and ``hr``; columns
    named in ``keep`` are carried along (e.g. the copy position). With
    ``keep_empty``, a snapshot without records gives one row with a NULL branch.
    """
    exploded = with_document(snapshots, RECORDS_SCHEMA).select(
        "snapshot_id", "dt", "hr", *keep,
        (F.explode_outer if keep_empty else F.explode)(all_records(F.col("doc"), branches)).alias("r"),
    )
    return exploded.select(
        "snapshot_id", "dt", "hr",
        F.col("r.branch").alias("branch"),
        F.col("r.line").alias("line"),
        journey_id(F.col("r.journey_ref")).alias("journey"),
        F.col("r.modes").alias("modes"),
        *keep,
    )


def estimated_calls(snapshots: DataFrame, keep=()) -> DataFrame:
    """One row per EstimatedCall of every estimated vehicle journey, times read as instants."""
    journeys = estimated_journeys(F.col("doc")["Siri"]["ServiceDelivery"]["EstimatedTimetableDelivery"])
    per_journey = with_document(snapshots, CALLS_SCHEMA).select("snapshot_id", "dt", "hr", *keep, F.explode(journeys).alias("j"))
    calls = per_journey.select(
        "snapshot_id", "dt", "hr", *keep,
        F.col("j.LineRef.value").alias("line"),
        journey_id(F.col("j.DatedVehicleJourneyRef")).alias("journey"),
        F.explode(F.col("j.EstimatedCalls.EstimatedCall")).alias("c"),
    )
    return calls.select(
        "snapshot_id", "dt", "hr", "line", "journey",
        F.col("c.Order").cast("int").alias("call_order"),
        iso_instant(F.col("c.AimedDepartureTime")).alias("aimed_ts"),
        iso_instant(F.col("c.ExpectedDepartureTime")).alias("expected_ts"),
        F.col("c.DepartureStatus").alias("status"),
        F.col("c.StopPointRef.value").alias("stop"),
        *keep,
    )


def record_counts(snapshots: DataFrame) -> DataFrame:
    """Per snapshot row: whether it parsed and how many records each branch and the calls hold.

    Parsed with a schema of list structure only, so no journey field is
    materialised; the counts are sizes of the flattened lists.
    """
    doc = F.col("doc")
    sd = doc["Siri"]["ServiceDelivery"]

    def entries(deliveries: Column, items: str) -> Column:
        return F.flatten(F.transform(_items(deliveries), lambda d: _items(d[items])))

    journeys = estimated_journeys(sd["EstimatedTimetableDelivery"])
    return with_document(snapshots, COUNTS_SCHEMA).select(
        *snapshots.columns,
        F.coalesce(doc["Siri"].isNotNull(), F.lit(False)).alias("parsed"),
        F.size(entries(sd["VehicleMonitoringDelivery"], "VehicleActivity")).cast("bigint").alias("vm_records"),
        F.size(entries(sd["StopMonitoringDelivery"], "MonitoredStopVisit")).cast("bigint").alias("sm_records"),
        F.size(journeys).cast("bigint").alias("et_records"),
        F.size(calls_of(journeys)).cast("bigint").alias("calls"),
    )
