"""Jobs without reference SQL, against brute-force Python over whole tables."""

import json
import os
from collections import Counter

import pyarrow as pa

from tests.conftest import tables
from transitlake.operators import profile as profiles
from transitlake.plans import poll_jobs, snapshot_jobs
from transitlake.sinks.points import FolderStore

SCALE = "odd"


def distinct_payloads(spark):
    rows = spark.read.parquet(f"{tables(SCALE)}/feed_snapshots.parquet").select("snapshot_id", "payload").collect()
    return {r.snapshot_id: r.payload for r in rows}


def walk(node, prefix, out):
    if isinstance(node, dict):
        for key, value in node.items():
            path = f"{prefix}.{key}" if prefix else key
            out.add(path)
            walk(value, path, out)
    elif isinstance(node, list):
        for value in node:
            walk(value, prefix + "[]", out)


def expected_paths(payloads):
    counts = Counter()
    for payload in payloads.values():
        try:
            doc = json.loads(payload)
        except (TypeError, ValueError):
            continue
        found = set()
        walk(doc, "", found)
        counts.update(found)
    return dict(counts)


def test_field_paths_brute_force(spark):
    got = {r.field_path: r.docs_count for r in snapshot_jobs.snapshot_field_paths(spark, tables(SCALE)).collect()}
    assert got == expected_paths(distinct_payloads(spark))


def test_schema_profile_covers_every_path(spark):
    profile = {r.field_path: r for r in snapshot_jobs.schema_profile(spark, tables(SCALE)).collect()}
    keys = expected_paths(distinct_payloads(spark))
    assert set(keys) <= set(profile)
    assert profile["Siri"].inferred_type == "struct"
    assert profile["Siri.ServiceDelivery.EstimatedTimetableDelivery"].inferred_type == "array"
    mode = profile["Siri.ServiceDelivery.StopMonitoringDelivery[].MonitoredStopVisit[].MonitoredVehicleJourney.VehicleMode"]
    assert mode.inferred_type == "string" and "array" in mode.json_types


def test_field_types_leave_a_task_in_small_batches():
    payload = json.dumps({f"key{i}": i for i in range(300)})
    snapshots = pa.record_batch({"snapshot_id": range(200), "copy_file": ["f"] * 200, "copy_row": range(200), "payload": [payload] * 200})
    sizes = [batch.num_rows for batch in profiles._field_types_of_batches(iter([snapshots]))]
    assert sum(sizes) == 200 * 300 and max(sizes) < 10_000


def test_probe_reports_branches_and_samples(spark):
    rows = snapshot_jobs.probe_snapshot_schema(spark, tables(SCALE)).collect()
    sections = Counter(r.section for r in rows)
    assert sections["branch"] == 3 and sections["schema"] > 0 and 0 < sections["sample"] <= 15
    presence = snapshot_jobs.branch_presence(spark, tables(SCALE)).collect()[0]
    counts = {r.name: int(r.value) for r in rows if r.section == "branch"}
    assert counts == {"VehicleMonitoringDelivery": presence.vmd_count, "StopMonitoringDelivery": presence.smd_count,
                      "EstimatedTimetableDelivery": presence.etd_count}


def test_metric_points_delivered_once_each(spark, scratch):
    receipts = poll_jobs.write_metric_points(spark, tables(SCALE), store=FolderStore(scratch), batch_size=7).collect()
    lines = [line for name in os.listdir(scratch) for line in open(os.path.join(scratch, name)).read().split("\n")]
    expected = [r.line_protocol for r in poll_jobs.encode_health_line_protocol(spark, tables(SCALE)).collect()]
    assert sorted(lines) == sorted(expected)
    assert sum(r.lines for r in receipts) == len(expected)
    assert all(r.lines <= 7 for r in receipts)
