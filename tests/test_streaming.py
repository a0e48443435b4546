"""Streams drained in several micro-batches, stopped and resumed, equal the batch jobs."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tests.compare import diff
from tests.conftest import tables
from transitlake.plans import flat_jobs, poll_jobs, snapshot_jobs
from transitlake.streaming import jobs as stream

SOURCE = tables("odd")


def arrivals(spark, name, order_col, folder, parts=4):
    """Split a table into ``parts`` files in arrival order, as new files would land."""
    df = spark.read.parquet(f"{SOURCE}/{name}.parquet")
    bucket = F.ntile(parts).over(Window.orderBy(order_col))
    ranked = df.withColumn("_part", bucket).cache()
    paths = []
    for part in range(1, parts + 1):
        path = f"{folder}/incoming-{part}"
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    ranked.unpersist()
    return paths


def land(paths, folder, name):
    """Copy split files into the stream folder under the table's name, one arrival each."""
    for path in paths:
        for f in sorted(os.listdir(path)):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(path, f), os.path.join(folder, f"{name}-{os.path.basename(path)}.parquet"))


def run_in_two_goes(spark, scratch, name, order_col, job, **kwargs):
    incoming = arrivals(spark, name, order_col, f"{scratch}/split")
    folder = f"{scratch}/stream"
    os.makedirs(folder)
    locations = {"checkpoint": f"{scratch}/checkpoint", "table": f"{scratch}/table", **kwargs}
    land(incoming[:2], folder, name)
    job(spark, folder, max_files_per_trigger=1, **locations).collect()
    land(incoming[2:], folder, name)
    return job(spark, folder, max_files_per_trigger=1, **locations)


def rows(df, columns=None):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_activity_stream(spark, scratch):
    result = run_in_two_goes(spark, scratch, "vehicle_records", "received_ts", stream.stream_hourly_activity)
    lines = flat_jobs.flat_line_hourly_events(spark, SOURCE).select(
        F.lit("line").alias("kind"), "dt", "hr", F.col("line").alias("dimension"), "events_count")
    modes = flat_jobs.flat_mode_hourly_events(spark, SOURCE).select(
        F.lit("mode").alias("kind"), "dt", "hr", F.col("mode").alias("dimension"), "events_count")
    assert diff(rows(result), rows(lines.unionByName(modes))) == ""


def test_landing_stream(spark, scratch):
    base = f"{scratch}/raw"
    result = run_in_two_goes(spark, scratch, "feed_snapshots", "received_ts", stream.stream_snapshot_landing, base=base)
    batch = snapshot_jobs.land_raw_snapshots(spark, SOURCE, base=f"{scratch}/raw-batch")
    columns = ["snapshot_id", "source", "dt", "hr", "stamp", "payload_bytes"]
    assert diff(rows(result, columns), rows(batch, columns)) == ""
    files = [f for _, _, names in os.walk(base) for f in names if f.endswith(".json")]
    assert len(files) == result.count()


def test_poll_health_stream(spark, scratch):
    result = run_in_two_goes(spark, scratch, "poll_log", "started_ts", stream.stream_poll_health)
    assert diff(rows(result), rows(poll_jobs.poll_health_points(spark, SOURCE))) == ""


def test_validation_stream(spark, scratch):
    result = run_in_two_goes(spark, scratch, "feed_snapshots", "received_ts", stream.stream_validate_payloads,
                             quarantine=f"{scratch}/quarantine")
    assert diff(rows(result), rows(snapshot_jobs.validate_snapshot_payloads(spark, SOURCE))) == ""


def test_avg_delay_stream(spark, scratch):
    result = run_in_two_goes(spark, scratch, "feed_snapshots", "received_ts", stream.stream_hourly_avg_delay)
    expected = {(r.dt, r.hr): (r.calls_count, r.avg_delay_s) for r in snapshot_jobs.hourly_avg_delay(spark, SOURCE).collect()}
    got = {(r.dt, r.hr): (r.calls_count, r.avg_delay_s) for r in result.collect()}
    assert got.keys() == expected.keys()
    for key, (count, mean) in expected.items():
        assert got[key][0] == count and got[key][1] == pytest.approx(mean, abs=1e-6)
