"""Fields of unexpected JSON types, incomplete points and empty tables. All inputs are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.tables import ts
from transitlake.operators.flatten import journey_records
from transitlake.operators.profile import branch_flags
from transitlake.operators.validate import with_reason
from transitlake.plans import flat_jobs
from transitlake.sinks.points import HttpStore, encode_points, to_points
from transitlake.sources.manifest import parse_messages


def snapshots(spark, deliveries):
    rows = [(i, json.dumps({"Siri": {"ServiceDelivery": d}}), "2026-01-16", "07") for i, d in enumerate(deliveries)]
    return spark.createDataFrame(rows, "snapshot_id long, payload string, dt string, hr string")


def test_only_text_and_objects_name_a_journey(spark):
    refs = ["J1", {"value": "J2"}, "{x", "", 5, True, ["x"], None, {"other": "J3"}]
    visits = [{"MonitoredVehicleJourney": {"LineRef": {"value": str(i)}, "DatedVehicleJourneyRef": ref}} for i, ref in enumerate(refs)]
    records = journey_records(snapshots(spark, [{"VehicleMonitoringDelivery": [{"VehicleActivity": visits}]}]))
    found = {int(r.line): r.journey for r in records.collect()}
    assert [found[i] for i in range(len(refs))] == ["J1", "J2", "{x", "", None, None, None, None, None]


def test_branches_of_any_type_are_present(spark):
    docs = snapshots(spark, [{"VehicleMonitoringDelivery": v} for v in ([], {}, "text", "", 0, None)] + [{}])
    assert [r.has_vm for r in branch_flags(docs).orderBy("snapshot_id").collect()] == [True] * 5 + [False] * 2
    reasons = [r.reason for r in with_reason(docs).orderBy("snapshot_id").collect()]
    assert reasons == [None] * 5 + ["no_delivery"] * 2


def test_payloads_are_parsed_once(spark):
    docs = snapshots(spark, [{}])
    for rows, parsers in ((journey_records(docs), 1), (branch_flags(docs), 1), (with_reason(docs), 2)):
        text = rows._jdf.queryExecution().optimizedPlan().toString()
        assert text.count("from_json") == parsers


def test_messages_are_whole_objects_with_a_text_path(spark):
    values = ['{"hdfs_path": "/a", "payload_bytes": "12"}', '{"x": {"hdfs_path": 1}, "hdfs_path": "/b", "payload_bytes": 3}',
              '{"hdfs_path": "/c"} trailing', '{"hdfs_path": "/d"}, {}', '{"hdfs_path": 5}', '{"hdfs_path": null}', "[]", "beat", "", None]
    events = spark.createDataFrame([("t", 0, i, ts("2026-01-16 07:00:00"), v) for i, v in enumerate(values)],
                                   "topic string, partition int, offset long, timestamp timestamp, value string")
    assert [(r.hdfs_path, r.payload_bytes) for r in parse_messages(events).orderBy("offset").collect()] == [("/a", 12), ("/b", 3)]


def test_points_without_a_time_are_left_out(spark):
    rows = spark.createDataFrame([(1, ts("2026-01-16 07:00:00")), (2, None)], "n long, time timestamp")
    assert [r.line for r in encode_points(to_points(rows, "m", {"a": "b"}, ["n"])).collect()] == ["m,a=b n=1i 1768546800"]


def test_the_store_hears_the_precision():
    assert HttpStore("http://store", "o", "b", "made-up-token").endpoint("ns").endswith("precision=ns")


@pytest.mark.parametrize("job", [flat_jobs.materialize_flat_records, flat_jobs.incremental_line_hourly_upsert])
def test_no_records_give_an_empty_table(spark, scratch, job):
    spark.read.parquet(f"{tables('sf0.001')}/vehicle_records.parquet").where(F.lit(False)).write.parquet(f"{scratch}/vehicle_records.parquet")
    assert job(spark, scratch).count() == 0


def test_records_without_hour_keys_are_not_in_the_table(spark, scratch):
    row = spark.read.parquet(f"{tables('sf0.001')}/vehicle_records.parquet").limit(1)
    row.withColumn("record_path", F.lit("/elsewhere/a.json")).write.parquet(f"{scratch}/vehicle_records.parquet")
    assert flat_jobs.materialize_flat_records(spark, scratch).count() == 0
