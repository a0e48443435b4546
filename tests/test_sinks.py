"""Landing files, merging batches into tables, and delivering metric points (rows made up for the test)."""

import os

from pyspark.sql import functions as F

from tests.conftest import tables
from transitlake.plans import snapshot_jobs
from transitlake.sinks.points import FolderStore, to_points, write_points
from transitlake.sinks.tables import _touched_rows, add_by_key, staged_merge


def test_landing_is_byte_exact_and_idempotent(spark, scratch):
    base = f"{scratch}/raw"
    marker = f"{base}/keep.txt"
    first = snapshot_jobs.land_raw_snapshots(spark, tables("odd"), base=base).collect()
    os.makedirs(base, exist_ok=True)
    with open(marker, "w") as out:
        out.write("not a snapshot")
    second = snapshot_jobs.land_raw_snapshots(spark, tables("odd"), base=base).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len({r.snapshot_id for r in first}) == len(first)
    payloads = {r.snapshot_id: r.payload for r in
                spark.read.parquet(f"{tables('odd')}/feed_snapshots.parquet").where("payload IS NOT NULL").collect()}
    assert set(payloads) == {r.snapshot_id for r in first}
    for row in first:
        assert row.path == f"{base}/source={row.source}/dt={row.dt}/hr={row.hr}/{row.source}_{row.stamp}.json"
        with open(row.path, "rb") as landed:
            content = landed.read()
        assert content == payloads[row.snapshot_id].encode("utf-8")
        assert row.payload_bytes == len(content)
    files = [f for _, _, names in os.walk(base) for f in names if f.endswith(".json")]
    assert len(files) == len(first)
    assert open(marker).read() == "not a snapshot"


def test_staged_merge_applies_each_batch_once(spark, scratch):
    table = f"{scratch}/counts"
    merge = add_by_key(["dt", "line"], ["n"])
    batch = spark.createDataFrame([("A", 2, "d1"), ("B", 1, "d1")], "line string, n bigint, dt string")
    later = spark.createDataFrame([("A", 5, "d1"), ("C", 1, "d2")], "line string, n bigint, dt string")
    staged_merge(spark, batch, table, ["dt"], merge, 1)
    staged_merge(spark, batch, table, ["dt"], merge, 1)
    staged_merge(spark, later, table, ["dt"], merge, 2)
    stored = spark.read.schema("line string, n bigint, dt string").parquet(table)
    assert sorted(map(tuple, stored.collect())) == [("A", 7, "d1"), ("B", 1, "d1"), ("C", 1, "d2")]


def test_points_skip_null_fields_and_empty_input_sends_nothing(spark, scratch):
    rows = spark.createDataFrame(
        [("a b", "x,y=z", 3, None), ("c", "d", None, 4)],
        "source string, feed string, files bigint, bytes bigint",
    ).withColumn("time", F.lit("2026-01-16 07:00:00").cast("timestamp"))
    points = to_points(rows, "m", {"source": F.col("source"), "feed": F.col("feed")}, ["files", "bytes"])
    receipts = write_points(points, FolderStore(f"{scratch}/store"), batch_size=1).collect()
    assert sum(r.lines for r in receipts) == 2
    text = sorted(open(os.path.join(f"{scratch}/store", n)).read() for n in os.listdir(f"{scratch}/store"))
    assert text == ["m,feed=d,source=c bytes=4i 1768546800", "m,feed=x\\,y\\=z,source=a\\ b files=3i 1768546800"]
    empty = write_points(points.where("false"), FolderStore(f"{scratch}/empty")).collect()
    assert empty == [] and not os.path.exists(f"{scratch}/empty")


def test_merge_of_thousands_of_hours_prunes_partitions(spark, scratch):
    hours = spark.range(3000).selectExpr("cast(id div 24 as string) dt", "lpad(id % 24, 2, '0') hr", "1L as n")
    table = f"{scratch}/hours"
    for batch in (1, 2):
        staged_merge(spark, hours.coalesce(1), table, ["dt"], add_by_key(["dt", "hr"], ["n"]), batch)
    stored = spark.read.schema(hours.schema).parquet(table)
    assert stored.groupBy("n").count().collect() == [(2, 3000)]
    plan = _touched_rows(stored, hours, ["dt"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
