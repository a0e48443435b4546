"""Landing snapshots and reading the raw zone back gives the same journey counts."""

from pyspark.sql import functions as F
from transitlake.functions.journeys import serialize_payload
from transitlake.functions.paths import normalize_hour
from transitlake.operators import flatten
from transitlake.operators.ordering import newest_first, preview


def test_small_helpers(spark):
    df = spark.createDataFrame([("2026-01-16", "7"), ("2026-01-17", "07"), ("2026-01-16", "x")], "dt string, hr string")
    hours = df.select(normalize_hour(F.col("hr")).alias("a"), normalize_hour(F.col("hr"), pad=False).alias("b"))
    assert [tuple(r) for r in hours.collect()] == [("07", "7"), ("07", "7"), (None, None)]
    assert [r.dt for r in newest_first(df).collect()][0] == "2026-01-17"
    assert preview(df, 1, ["dt", "hr"]).collect()[0].hr == "7"
    text = spark.createDataFrame([("é", None)], "a string, b string").select(
        *[c.alias(n) for n, c in serialize_payload(F.struct("a", "b")).items()]).collect()[0]
    assert (text.json, text.payload_bytes) == ('{"a":"é","b":null}', 19)


def test_flat_records_from_json_files(spark, scratch):
    import json
    import os

    from transitlake.plans import flat_jobs

    # Made-up flat records for the test: two files in one hour, one outside the layout.
    folder = f"{scratch}/flat/source=a/dt=2026-01-16/hr=7"
    os.makedirs(folder)
    lines = [{"LineRef": {"value": "A"}, "VehicleMode": ["bus"]}, {"LineRef": {"value": "A"}},
             {"LineRef": {"value": ""}}, {"VehicleMode": "bus"}]
    with open(f"{folder}/a_20260116T070000Z.json", "w") as out:
        out.write("\n".join(json.dumps(x) for x in lines))
    with open(f"{folder}/a_20260116T072000Z.json", "w") as out:
        out.write(json.dumps({"LineRef": {"value": "B"}}))
    os.makedirs(f"{scratch}/flat/source=a/backfill")
    with open(f"{scratch}/flat/source=a/backfill/a_x.json", "w") as out:
        out.write(json.dumps({"LineRef": {"value": "A"}}))
    counts = {(r.hr, r.line): r.events_count
              for r in flat_jobs.flat_line_hourly_events_from_json(spark, f"{scratch}/flat").collect()}
    assert counts == {("07", "A"): 2, ("07", "B"): 1}
