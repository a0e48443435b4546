"""Jobs over the history of the feed, on small tables made up for the tests."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tests.tables import ts, write_table
from transitlake.functions.names import normalized
from transitlake.plans import call_jobs, flat_jobs, report_jobs, snapshot_jobs
from transitlake.sinks import files
from transitlake.sinks.records import stored_records
from transitlake.streaming import jobs as stream_jobs


def call(order, expected, status="onTime", aimed="2026-03-02T09:00:00Z", stop="S1"):
    return {"Order": order, "AimedDepartureTime": aimed, "ExpectedDepartureTime": expected, "DepartureStatus": status, "StopPointRef": {"value": stop}}


def snapshot(i, minute, calls, line="L1", received=None, copies=1, path=None):
    """Rows of ``feed_snapshots`` with one journey."""
    journey = {"LineRef": {"value": line}, "VehicleMode": ["bus"], "DatedVehicleJourneyRef": "J1", "EstimatedCalls": {"EstimatedCall": calls}}
    frame = {"EstimatedTimetableDelivery": [{"EstimatedJourneyVersionFrame": [{"EstimatedVehicleJourney": [journey]}]}]}
    at = ts("2026-03-02T08:00:00") + dt.timedelta(minutes=minute)
    row = {"snapshot_id": i, "source": "a", "feed": "f", "ingest_ts": at, "received_ts": received or at, "hdfs_path": path or f"/zone/{i}.json",
           "payload": json.dumps({"Siri": {"ServiceDelivery": frame}})}
    return [row] * copies


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_call_in_many_snapshots_counts_once(spark, scratch):
    seen = [s for m in range(30) for s in snapshot(m, 2 * m, [call(1, f"2026-03-02T09:{m:02d}:00Z")], copies=1 + m % 2)]
    last = snapshot(99, 70, [call(1, None, "cancelled"), call(2, "2026-03-02T09:01:30Z", "early")])
    write_table(spark, scratch, "feed_snapshots", seen + last)
    assert rows(call_jobs.line_punctuality(spark, scratch)) == [("2026-03-02", "L1", 2, 0, 0, 1, 1, 90.0)]


def test_changes_of_a_call_are_kept_as_versions(spark, scratch):
    said = ["2026-03-02T09:01:00Z", "2026-03-02T09:01:00Z", "2026-03-02T09:02:00Z", "2026-03-02T09:01:00Z", None]
    write_table(spark, scratch, "feed_snapshots", [s for i, t in enumerate(said) for s in snapshot(i, i, [call(1, t)], copies=2)])
    history = sorted(call_jobs.call_change_history(spark, scratch).collect(), key=lambda r: r.version)
    assert [(r.version, r.expected_ts and r.expected_ts.minute, r.valid_from.minute, r.valid_to and r.valid_to.minute, r.snapshots_count) for r in history] == [
        (1, 1, 0, 2, 2), (2, 2, 2, 3, 1), (3, 1, 3, 4, 1), (4, None, 4, None, 1)]


def test_predictions_are_measured_against_the_last_report(spark, scratch):
    said = {0: "2026-03-02T09:01:00Z", 10: "2026-03-02T08:59:00Z", 70: "2026-03-02T09:00:30Z"}
    write_table(spark, scratch, "feed_snapshots", [s for m, t in said.items() for s in snapshot(m, m, [call(1, t)], copies=2)])
    assert rows(call_jobs.prediction_accuracy(spark, scratch)) == [("L1", 50, 1, -90.0, 90.0), ("L1", 60, 1, 30.0, 30.0)]


def test_delay_grows_between_neighbouring_stops_only(spark, scratch):
    at = lambda m: f"2026-03-02T09:{m:02d}:00Z"
    calls = [call(1, at(1), aimed=at(0), stop="A"), call(2, at(7), aimed=at(5), stop="B"), call(4, at(20), aimed=at(15), stop="C")]
    write_table(spark, scratch, "feed_snapshots", snapshot(1, 0, calls, copies=2))
    assert rows(call_jobs.segment_delay_growth(spark, scratch)) == [("A", "B", 1, 360.0, 60.0)]


def test_more_versions_of_a_stop_change_no_delay(spark, scratch):
    write_table(spark, scratch, "feed_snapshots", snapshot(1, 0, [call(1, "2026-03-02T09:02:00Z"), call(2, "2026-03-02T09:01:00Z", stop="S2"), call(3, "2026-03-02T09:01:00Z", stop="")]))
    version = lambda i, day, name: {"stop_version_id": i, "stop_point_ref": "S1", "stop_name": name, "area": "Town", "published_ts": ts(f"2026-03-0{day}T00:00:00")}
    expected = [("S1", None, "Town", None, None, 1, 120.0, 120.0), ("S2", None, None, None, None, 1, 60.0, 60.0)]
    write_table(spark, scratch, "stops", [version(5, 1, "Old"), version(3, 2, "Tied"), version(4, 2, None)])
    assert sorted(map(tuple, call_jobs.stop_delay_map(spark, scratch).collect()), key=str) == expected


def test_an_outage_across_days_is_one(spark, scratch):
    """F: failed, S: succeeded; the second day of source a has no success at all, and source b ends in a failure."""
    log = {"a": {"01": "SFSF", "02": "FF", "03": "FSFFS", "04": "SF", "05": "S"}, "b": {"01": "FS", "04": "F"}}
    polls, i = [], 0
    for source, days in log.items():
        for day, attempts in days.items():
            for hour, outcome in enumerate(attempts):
                i += 1
                at = ts(f"2026-03-{day}T{hour:02d}:00:00")
                polls.append({"poll_id": i, "source": source, "feed": "f", "started_ts": at, "finished_ts": at, "error_class": "ReadTimeout" if outcome == "F" else None})
    write_table(spark, scratch, "poll_log", polls)
    found = report_jobs.feed_outages(spark, scratch).select("source", "first_poll_id", F.date_format("recovered_ts", "dd HH"), "failed_attempts")
    assert rows(found.na.fill("never")) == [("a", 2, "01 02", 1), ("a", 4, "03 01", 4), ("a", 9, "03 04", 2), ("a", 13, "05 00", 1), ("b", 15, "01 01", 1), ("b", 17, "never", 1)]


def test_names_in_one_spelling(spark, scratch):
    names = ["Été", "E\u0301TE\u0301 ", "\u2003été", "Straße", "STRASSE", " \t", None, "a  b"]
    assert [normalized(n) for n in names if n is not None] == ["été"] * 3 + ["strasse"] * 2 + ["", "a  b"]
    write_table(spark, scratch, "vehicle_records", [{"record_path": "/x", "received_ts": ts("2026-03-02T00:00:00"), "destination_name": n} for n in names + names])
    found = flat_jobs.destination_name_variants(spark, scratch).collect()
    assert {(r.name, r.records_count, r.spellings_count) for r in found} == {("été", 2, 3), ("strasse", 2, 2), ("", 2, 1), ("a  b", 2, 1)}
    assert {r.spelling for r in found} == set(names) - {None}


def message(i, path, **more):
    return {"topic": "t", "partition": 0, "offset": i, "timestamp": ts("2026-03-02T08:00:00"), "value": json.dumps({"hdfs_path": path, **more})}


def test_announced_files_are_loaded_once(spark, scratch):
    """Messages arrive in three files, with a restart after each; one is repeated, one has nothing stored at first."""
    write_table(spark, f"{scratch}/store", "feed_snapshots", [*snapshot(1, 0, [], copies=2), *snapshot(2, 0, []), *snapshot(3, 5, [], path="/zone/2.json"), *snapshot(4, 0, [])])
    snapshots = snapshot_jobs.read_snapshots(spark, f"{scratch}/store")
    topic, table = f"{scratch}/topic", f"{scratch}/records"
    for n, batch in enumerate(([message(0, "/zone/1.json"), message(1, "/zone/9.json")], [message(2, "/zone/1.json"), message(3, "/zone/2.json")], [message(4, "/zone/2.json"), message(5, "/zone/9.json")])):
        write_table(spark, f"{scratch}/new{n}", "manifest_events", batch)
        os.makedirs(topic, exist_ok=True)
        part, = [f for f in os.listdir(f"{scratch}/new{n}/manifest_events.parquet") if f.endswith(".parquet")]
        os.link(f"{scratch}/new{n}/manifest_events.parquet/{part}", f"{topic}/manifest_events-{n}.parquet")
        status = stream_jobs.stream_manifest_ingest(spark, topic, f"{scratch}/checkpoint", table, snapshots=snapshots)
    assert rows(status) == [("/zone/1.json", "loaded", 1), ("/zone/2.json", "loaded", 2), ("/zone/9.json", "missing", 0)]
    assert sorted(r.snapshot_id for r in stored_records(spark, table).collect()) == [1, 2, 3]
    query = stream_jobs.start_manifest_ingest(spark, topic, table, f"{scratch}/checkpoint", snapshots=snapshots)
    assert query.isActive  # keeps waiting for messages
    query.stop()


def test_records_are_parsed_once_over_all_runs(spark, scratch):
    day = lambda n: ts(f"2026-03-0{n}T12:00:00")
    first = [*snapshot(1, 0, [], copies=2), *snapshot(2, 5, [], received=day(3))]
    write_table(spark, f"{scratch}/a", "feed_snapshots", first)
    write_table(spark, f"{scratch}/b", "feed_snapshots", first + snapshot(1, 0, [], received=day(4)) + snapshot(3, 0, [], received=day(4)))
    table = f"{scratch}/records"
    snapshot_jobs.refresh_journey_records(spark, f"{scratch}/a", table)
    before = {r[0] for r in spark.read.parquet(f"{table}/records").select(F.input_file_name()).distinct().collect()}
    assert sorted(r.snapshot_id for r in snapshot_jobs.refresh_journey_records(spark, f"{scratch}/b", table).collect()) == [1, 2, 3]
    after = {r[0] for r in spark.read.parquet(f"{table}/records").select(F.input_file_name()).distinct().collect()}
    assert before < after and len(after - before) == 1  # only the new snapshot was parsed


def test_records_of_a_write_that_broke_off_are_left_out(spark, scratch):
    write_table(spark, scratch, "feed_snapshots", snapshot(1, 0, []))
    table = f"{scratch}/records"
    snapshot_jobs.refresh_journey_records(spark, scratch, table)
    os.rename(f"{table}/handled", f"{scratch}/never-written")
    assert stored_records(spark, table).count() == 0
    assert snapshot_jobs.refresh_journey_records(spark, scratch, table).count() == 1


def test_backfill_replaces_only_its_hours(spark, scratch):
    """Metrics of two hours; then one file goes, and each hour in turn is computed again."""
    base, table = f"{scratch}/zone", f"{scratch}/metrics"
    write_table(spark, scratch, "feed_snapshots", snapshot(1, 0, []) + snapshot(2, 61, [], line="L2"))
    landed = snapshot_jobs.land_raw_snapshots(spark, scratch, base).collect()
    lines = lambda df: sorted((r.hr, r.dimension) for r in df.where("kind = 'line'").collect())
    hour = lambda n: dt.datetime(2026, 3, 2, n)
    assert lines(snapshot_jobs.backfill_line_mode_metrics(spark, base, table)) == [("08", "L1"), ("09", "L2")]
    os.rename(next(r.path for r in landed if r.hr == "08"), f"{scratch}/moved-away")
    assert lines(snapshot_jobs.backfill_line_mode_metrics(spark, base, table, hour(9), hour(10))) == [("08", "L1"), ("09", "L2")]
    assert lines(snapshot_jobs.backfill_line_mode_metrics(spark, base, table, hour(8), hour(9))) == [("09", "L2")]
    assert lines(snapshot_jobs.backfill_line_mode_metrics(spark, base, table)) == [("09", "L2")]


def test_paths_without_a_scheme_follow_sparks_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    try:
        conf.set("fs.defaultFS", "hdfs://master:9000")
        assert files.resolve(spark, "/data/pt/raw") == "hdfs://master:9000/data/pt/raw"
        assert files.resolve(spark, "s3a://bucket/raw") == "s3a://bucket/raw"
    finally:
        conf.set("fs.defaultFS", before)
    assert files.resolve(spark, "/data/pt/raw") == "/data/pt/raw"
