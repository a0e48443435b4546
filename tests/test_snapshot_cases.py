"""Small hand-made snapshots with every awkward shape the feed sends.

All payloads here are made up for the test.
"""

import json

import pytest

from tests.tables import ts, write_table
from transitlake.plans import snapshot_jobs as jobs

HOUR = "2026-01-16 07:05:00"


def envelope(vm=None, sm=None, et=None, **extra):
    delivery = dict(extra)
    if vm is not None:
        delivery["VehicleMonitoringDelivery"] = vm
    if sm is not None:
        delivery["StopMonitoringDelivery"] = sm
    if et is not None:
        delivery["EstimatedTimetableDelivery"] = et
    return json.dumps({"Siri": {"ServiceDelivery": delivery}})


def journey(line, mode, ref, **extra):
    out = {"LineRef": {"value": line} if line is not ... else None, "VehicleMode": mode, "DatedVehicleJourneyRef": ref}
    out.update(extra)
    return out


FULL = envelope(
    vm=[{"VehicleActivity": [{"MonitoredVehicleJourney": journey("A", ["bus"], {"value": "J1"})}]}, {}],
    sm=[{"MonitoredStopVisit": [{"MonitoredVehicleJourney": journey("A", ["bus"], "J1")}]}],
    et=[{"EstimatedJourneyVersionFrame": [{"EstimatedVehicleJourney": [
        journey("B", [], {"value": "J2"}, EstimatedCalls={"EstimatedCall": [
            {"Order": 1, "StopPointRef": {"value": "S1"}, "AimedDepartureTime": "2026-01-16T07:10:00Z",
             "ExpectedDepartureTime": "2026-01-16T07:11:00Z"},
            {"Order": 2, "AimedDepartureTime": "2026-01-16T07:20:00Z",
             "ExpectedDepartureTime": "2026-01-16T08:19:40+01:00", "DepartureStatus": "onTime"},
            {"Order": 3, "AimedDepartureTime": "2026-01-16T07:30:00Z", "ExpectedDepartureTime": ""},
        ]})]}]}],
)
ODD_SHAPES = envelope(
    vm=None,
    sm=[{"MonitoredStopVisit": [
        {"MonitoredVehicleJourney": journey("C ", "bus", None)},
        {"MonitoredVehicleJourney": journey("C", [None], "J3")},
        {"MonitoredVehicleJourney": journey("", ["tram", "tram"], "J4")},
        {"MonitoredVehicleJourney": {"LineRef": None, "DatedVehicleJourneyRef": "J5"}},
    ]}, {"MonitoredStopVisit": None}],
)
PAYLOADS = {
    1: FULL,
    2: ODD_SHAPES,
    3: json.dumps({"Siri": {"ServiceDelivery": {"VehicleMonitoringDelivery": None,
                                                "EstimatedTimetableDelivery": [{}]}}}),
    4: json.dumps({"error": {"code": 500, "message": "upstream"}}),
    5: FULL[: len(FULL) // 2],
    6: "",
    7: "  \n",
    8: None,
    9: json.dumps({"Siri": {"ServiceDelivery": {"ResponseTimestamp": "2026-01-16T07:05:00Z"}}}),
    10: json.dumps({"Siri": "unavailable"}),
    11: FULL + "}",
    12: FULL + " trailing",
}


@pytest.fixture(scope="module")
def snapshots(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("snapshots"))
    rows = []
    for sid, payload in PAYLOADS.items():
        rows.append({"snapshot_id": sid, "source": "capital_rt", "feed": "estimated_timetable_all",
                     "ingest_ts": ts(HOUR), "received_ts": ts("2026-01-16 07:05:09"),
                     "hdfs_path": f"hdfs://nn/raw/source=capital_rt/dt=2026-01-16/hr=07/capital_rt_{sid}.json",
                     "payload": payload})
    rows.append(dict(rows[0]))
    write_table(spark, folder, "feed_snapshots", rows)
    return folder


def test_copies_of_a_snapshot_are_counted_once(spark, snapshots):
    ids = [r.snapshot_id for r in jobs.flatten_estimated_timetable(spark, snapshots).collect()]
    assert ids == [1]


def test_branches_flatten_every_delivery(spark, snapshots):
    vm = jobs.flatten_vehicle_monitoring(spark, snapshots).collect()
    sm = jobs.flatten_stop_monitoring(spark, snapshots).collect()
    et = jobs.flatten_estimated_timetable(spark, snapshots).collect()
    assert [(r.snapshot_id, r.line, r.journey, r.modes) for r in vm] == [(1, "A", "J1", ["bus"])]
    assert sorted(((r.snapshot_id, r.line, r.journey, r.modes) for r in sm), key=repr) == sorted([
        (1, "A", "J1", ["bus"]),
        (2, None, "J5", None),
        (2, "", "J4", ["tram", "tram"]),
        (2, "C", "J3", [None]),
        (2, "C ", None, None),
    ], key=repr)
    assert [(r.snapshot_id, r.dt, r.hr, r.line, r.journey, r.modes) for r in et] == [
        (1, "2026-01-16", "07", "B", "J2", [])]


def test_calls_and_delays(spark, snapshots):
    calls = sorted(jobs.flatten_estimated_calls(spark, snapshots).collect(), key=lambda r: r.call_order)
    assert [r.call_order for r in calls] == [1, 2, 3]
    assert calls[2].expected_ts is None and calls[1].status == "onTime"
    avg = jobs.hourly_avg_delay(spark, snapshots).collect()
    assert [(r.calls_count, r.avg_delay_s) for r in avg] == [(2, 20.0)]
    p95 = jobs.hourly_p95_delay(spark, snapshots).collect()
    assert p95[0].p95_delay_s == pytest.approx(56.0)


def test_counts_use_each_snapshot_once(spark, snapshots):
    events = {r.line: r.events_count for r in jobs.line_hourly_events(spark, snapshots).collect()}
    assert events == {"A": 2, "B": 1, "C": 1, "C ": 1}
    journeys = {r.line: r.journeys_count for r in jobs.line_hourly_journeys(spark, snapshots).collect()}
    assert journeys == {"A": 1, "B": 1, "C": 1, "C ": 0}
    modes = {r.mode: r.events_count for r in jobs.mode_hourly_events(spark, snapshots).collect()}
    assert modes == {"bus": 2, "tram": 2, "UNKNOWN": 4}
    same = {r.mode: r.journeys_count for r in jobs.mode_hourly_journeys(spark, snapshots).collect()}
    assert same == modes
    distinct = {r.mode: r.journeys_count for r in jobs.mode_hourly_distinct_journeys(spark, snapshots).collect()}
    assert distinct == {"bus": 1, "tram": 1, "UNKNOWN": 3}


def test_top_lines_break_ties_by_line(spark, snapshots):
    top = jobs.top_lines_per_hour(spark, snapshots, n=2).collect()
    assert [(r.line, r.events_count) for r in top] == [("A", 2), ("B", 1)]


def test_branch_presence_and_validation(spark, snapshots):
    presence = jobs.branch_presence(spark, snapshots).collect()[0]
    assert (presence.vmd_count, presence.smd_count, presence.etd_count) == (1, 2, 2)
    reasons = {r.snapshot_id: r.reason for r in jobs.validate_snapshot_payloads(spark, snapshots).collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "no_siri_root", 5: "malformed_json", 6: "empty", 7: "empty",
                       8: "null_payload", 9: "no_delivery", 10: "no_siri_root", 11: "malformed_json",
                       12: "malformed_json"}


def test_record_counts_per_snapshot(spark, snapshots):
    counts = {r.snapshot_id: (r.parsed, r.vm_records, r.sm_records, r.et_records, r.calls)
              for r in jobs.snapshot_record_counts(spark, snapshots).collect()}
    assert counts[1] == (True, 1, 1, 1, 3)
    assert counts[2] == (True, 0, 4, 0, 0)
    assert counts[5] == (False, 0, 0, 0, 0)
    assert counts[8] == (False, 0, 0, 0, 0)
    assert len(counts) == 12


def test_field_paths_match_a_direct_walk(spark, snapshots):
    paths = {r.field_path: r.docs_count for r in jobs.snapshot_field_paths(spark, snapshots).collect()}
    assert paths["Siri.ServiceDelivery.VehicleMonitoringDelivery[].VehicleActivity[].MonitoredVehicleJourney.LineRef.value"] == 1
    assert paths["Siri.ServiceDelivery.VehicleMonitoringDelivery"] == 2
    assert paths["Siri"] == 5
    assert paths["error.code"] == 1
    assert not any(p.endswith("[]") for p in paths)


def test_validation_routes_snapshots(spark, snapshots, scratch):
    jobs.validate_snapshot_payloads(spark, snapshots, output=scratch).collect()
    onward = sorted(r.snapshot_id for r in spark.read.parquet(f"{scratch}/outcome=valid").collect())
    held = {r.snapshot_id: r.reason for r in spark.read.parquet(f"{scratch}/outcome=quarantine").collect()}
    assert onward == [1, 2, 3]
    assert held == {4: "no_siri_root", 5: "malformed_json", 6: "empty", 7: "empty", 8: "null_payload",
                    9: "no_delivery", 10: "no_siri_root", 11: "malformed_json", 12: "malformed_json"}


def test_stop_delay_and_journey_span(spark, snapshots):
    stops = [(r.stop, r.calls_count, r.avg_delay_s) for r in jobs.stop_hourly_delay(spark, snapshots).collect()]
    assert stops == [("S1", 1, 60.0)]
    spans = {r.journey: (r.snapshots_count, r.observations, r.span_hours)
             for r in jobs.journey_observed_span(spark, snapshots).collect()}
    assert spans["J1"] == (1, 2, 0.0)
    assert set(spans) == {"J1", "J2", "J3", "J4", "J5"}
