"""Streams over tables stored as folders of part files, as Spark writes them. All rows are made up for the tests."""

import json

from tests.tables import flat_path, ts, write_table
from transitlake.streaming import jobs as stream

TIME = ts("2026-03-02T07:00:00")
FILE = "hdfs://nn/data/transit/raw/source=S/dt=2026-03-02/hr=07/S_20260302T070000Z.json"
CALL = {"AimedDepartureTime": "2026-03-02T07:00:00Z", "ExpectedDepartureTime": "2026-03-02T07:01:30Z"}
JOURNEY = {"LineRef": {"value": "L1"}, "DatedVehicleJourneyRef": "J1", "EstimatedCalls": {"EstimatedCall": [CALL]}}
DELIVERY = {"EstimatedTimetableDelivery": [{"EstimatedJourneyVersionFrame": [{"EstimatedVehicleJourney": [JOURNEY]}]}]}
SNAPSHOT = {"snapshot_id": 1, "source": "S", "feed": "F", "ingest_ts": TIME, "received_ts": TIME, "hdfs_path": FILE,
            "payload": json.dumps({"Siri": {"ServiceDelivery": DELIVERY}})}
MESSAGE = {"topic": "manifest", "partition": 0, "offset": 5, "timestamp": TIME, "value": json.dumps({"source": "S", "hdfs_path": FILE})}


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_manifest(spark, scratch):
    write_table(spark, scratch, "manifest_events", [MESSAGE, MESSAGE | {"offset": 6}])
    assert rows(stream.manifest_stream_upsert(spark, scratch), "hdfs_path", "offset", "copies") == [(FILE, 5, 2)]


def test_hourly_activity(spark, scratch):
    record = {"record_path": flat_path("S", "2026-03-02", "07"), "line_ref": ("TRN:Line::1:",), "vehicle_mode": ["bus"], "received_ts": TIME}
    write_table(spark, scratch, "vehicle_records", [record, record])
    assert rows(stream.stream_hourly_activity(spark, scratch), "kind", "dt", "hr", "dimension", "events_count") == [
        ("line", "2026-03-02", "07", "TRN:Line::1:", 2), ("mode", "2026-03-02", "07", "bus", 2)]


def test_hourly_avg_delay(spark, scratch):
    write_table(spark, scratch, "feed_snapshots", [SNAPSHOT])
    assert rows(stream.stream_hourly_avg_delay(spark, scratch), "dt", "hr", "calls_count", "avg_delay_s") == [("2026-03-02", "07", 1, 90.0)]


def test_hourly_p95_delay(spark, scratch):
    write_table(spark, scratch, "feed_snapshots", [SNAPSHOT])
    assert rows(stream.stream_hourly_p95_delay(spark, scratch), "dt", "hr", "p95_delay_s") == [("2026-03-02", "07", 90.0)]


def test_hourly_volume(spark, scratch):
    write_table(spark, scratch, "zone_files", [{"path": FILE, "modification_time": TIME, "length": 12}])
    assert rows(stream.stream_hourly_volume(spark, scratch), "source", "dt", "hr", "files_count", "total_bytes") == [("S", "2026-03-02", "07", 1, 12)]


def test_manifest_ingest(spark, scratch):
    write_table(spark, scratch, "manifest_events", [MESSAGE])
    write_table(spark, scratch, "feed_snapshots", [SNAPSHOT])
    assert rows(stream.stream_manifest_ingest(spark, scratch), "hdfs_path", "status", "records_count") == [(FILE, "loaded", 1)]


def test_poll_health(spark, scratch):
    write_table(spark, scratch, "poll_log", [{"poll_id": 1, "source": "S", "feed": "F", "started_ts": TIME, "finished_ts": TIME, "error_class": "ReadTimeout"}])
    assert rows(stream.stream_poll_health(spark, scratch), "poll_id", "source", "success") == [(1, "S", 0)]


def test_snapshot_landing(spark, scratch):
    write_table(spark, scratch, "feed_snapshots", [SNAPSHOT])
    assert rows(stream.stream_snapshot_landing(spark, scratch), "snapshot_id", "payload_bytes") == [(1, len(SNAPSHOT["payload"]))]


def test_validate_payloads(spark, scratch):
    write_table(spark, scratch, "feed_snapshots", [SNAPSHOT, SNAPSHOT | {"snapshot_id": 2, "payload": "{"}])
    assert rows(stream.stream_validate_payloads(spark, scratch), "snapshot_id", "valid") == [(1, True), (2, False)]


def test_validation_copies_rejected_payloads_only(spark, scratch, monkeypatch):
    monkeypatch.setattr(stream, "remove_tree", lambda path: None)
    monkeypatch.setattr(stream, "PAYLOADS_PER_FILE", 2)
    write_table(spark, scratch, "feed_snapshots", [SNAPSHOT | {"snapshot_id": i, "payload": "{" if i > 3 else SNAPSHOT["payload"]} for i in range(6)])
    stream.stream_validate_payloads(spark, scratch, table=f"{scratch}/decisions", quarantine=f"{scratch}/quarantine")
    copied = spark.read.parquet(f"{scratch}/decisions.incoming/batch_id=0")
    assert rows(copied, "snapshot_id", "payload") == [(0, None), (1, None), (2, None), (3, None), (4, "{"), (5, "{")]
    assert max(r["count"] for r in copied.groupBy("_metadata.file_path").count().collect()) == 2
    assert rows(spark.read.parquet(f"{scratch}/quarantine"), "snapshot_id", "payload") == [(4, "{"), (5, "{")]
