"""Raw-zone listing, manifest messages and the collection log on hand-made rows.

Paths, messages and error texts here are made up for the test.
"""

import json

import pytest

from tests.tables import ts, write_table
from transitlake.plans import poll_jobs

RAW = "hdfs://nn/data/transit/raw"


def snap(source, day, hour, stamp):
    return f"{RAW}/source={source}/dt={day}/hr={hour}/{source}_{stamp}.json"


FILES = {
    snap("a", "2026-01-16", "07", "20260116T070000Z"): 100,
    snap("a", "2026-01-16", "7", "20260116T072000Z"): 200,
    snap("a", "2026-01-16", "09", "20260116T090000Z"): 0,
    snap("a", "2026-01-16", "10", "20260116T100000Z"): 5,
    snap("b", "2026-01-16", "23", "20260116T230000Z"): 7,
    snap("b", "2026-01-17", "00", "20260117T000000Z"): 8,
    snap("a", "2026-01-16", "07", "20260116T074000Z") + "._COPYING_": 50,
    f"{RAW}/source=a/dt=2026-01-16/_SUCCESS": 0,
    f"{RAW}/README.txt": 10,
    f"{RAW}/source=a/dt=2026-01-16/hr=07/b_20260116T070000Z.json": 9,
}


@pytest.fixture(scope="module")
def zone(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("zone"))
    write_table(spark, folder, "zone_files", [
        {"path": p, "modification_time": ts("2026-01-16 12:00:00"), "length": n} for p, n in FILES.items()])
    announced = snap("a", "2026-01-16", "07", "20260116T070000Z")
    message = {"source": "a", "feed": "f", "ingest_time_utc": "2026-01-16T07:00:00.123456+00:00",
               "payload_bytes": 100, "hdfs_path": announced, "url": "u"}
    older = dict(message, payload_bytes="100", hdfs_path=f"{RAW}/source=a/dt=2026-01-16/hr=08/a_x.json")
    del older["url"]
    events = [
        (0, 5, "2026-01-16 07:00:05", json.dumps(message)),
        (0, 6, "2026-01-16 07:00:06", json.dumps(message)),
        (1, 1, "2026-01-16 09:00:00", json.dumps(older)),
        (1, 2, "2026-01-16 09:00:01", json.dumps({"type": "heartbeat"})),
        (2, 1, "2026-01-16 09:00:02", "not json"),
    ]
    write_table(spark, folder, "manifest_events", [
        {"topic": "t", "partition": p, "offset": o, "timestamp": ts(t), "key": None, "value": v}
        for p, o, t, v in events])
    polls = [
        {"poll_id": 1, "source": "a", "feed": "f x", "started_ts": ts("2026-01-16 07:00:00"),
         "fetched_ts": ts("2026-01-16 07:00:00.250900"), "store_start_ts": ts("2026-01-16 07:00:01"),
         "stored_ts": ts("2026-01-16 07:00:01.5"), "finished_ts": ts("2026-01-16 07:00:02"),
         "payload_bytes": 100, "hdfs_path": announced, "kafka_partition": 0, "kafka_offset": 5},
        {"poll_id": 2, "source": "a", "feed": "f", "started_ts": ts("2026-01-16 07:02:00"),
         "finished_ts": ts("2026-01-16 07:02:01"), "error_class": "HTTPError", "http_status": 429,
         "error_text": "é" * 400},
        {"poll_id": 3, "source": "a", "feed": "f", "started_ts": ts("2026-01-16 08:00:00"),
         "fetched_ts": ts("2026-01-16 08:00:01"), "finished_ts": ts("2026-01-16 08:00:02"),
         "error_class": "CalledProcessError", "error_text": "put failed"},
        {"poll_id": 4, "source": "a", "feed": "f", "started_ts": ts("2026-01-16 08:02:00"),
         "finished_ts": ts("2026-01-16 08:02:01"), "error_class": "ReadTimeout"},
    ]
    write_table(spark, folder, "poll_log", polls)
    return folder


def test_health_points_and_failures(spark, zone, scratch):
    from transitlake.sinks.points import FolderStore

    health = {r.poll_id: r for r in poll_jobs.poll_health_points(spark, zone, store=FolderStore(scratch)).collect()}
    assert (health[1].fetch_ms, health[1].hdfs_ms, health[1].total_ms, health[1].success) == (250, 500, 2000, 1)
    assert (health[2].fetch_ms, health[2].success) == (None, 0)
    written = "".join(open(f"{scratch}/{name}").read() for name in sorted(__import__("os").listdir(scratch)))
    assert "pipeline_health,feed=f\\ x,source=a fetch_ms=250i,hdfs_ms=500i,kafka_offset=5i" in written
    lines = {r.poll_id: r.line_protocol for r in poll_jobs.encode_health_line_protocol(spark, zone).collect()}
    assert lines[4] == "pipeline_health,feed=f,source=a success=0i 1768550520000000000"
    failures = {r.poll_id: r for r in poll_jobs.classify_poll_failures(spark, zone).collect()}
    assert (failures[2].kind, failures[2].http_status, len(failures[2].body)) == ("http", 429, 300)
    assert (failures[3].kind, failures[3].body, failures[4].kind) == ("hdfs", None, "other")
    outcomes = {r.hr: (r.attempts, r.successes, r.http_errors, r.hdfs_errors, r.other_errors)
                for r in poll_jobs.hourly_poll_outcomes(spark, zone).collect()}
    assert outcomes == {"07": (2, 1, 1, 0, 0), "08": (2, 0, 0, 1, 1)}
