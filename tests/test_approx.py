"""Approximate jobs against exact answers, within their stated error."""

from pyspark.sql import functions as F

from tests.conftest import tables
from transitlake.operators.delay import approx_hourly_p95_delay, call_delays
from transitlake.plans import flat_jobs, snapshot_jobs


def test_approx_p95_lies_between_the_94th_and_96th_percentile(spark):
    d = tables("sf0.01")
    delays = call_delays(snapshot_jobs.flatten_estimated_calls(spark, d))
    exact = {(r.dt, r.hr): r for r in delays.groupBy("dt", "hr").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("delay_s", 0.94).alias("lo"),
        F.percentile("delay_s", 0.96).alias("hi")).collect()}
    approx = snapshot_jobs.approx_hourly_p95_delay(spark, d).collect()
    assert {(r.dt, r.hr) for r in approx} == set(exact)
    for r in approx:
        e = exact[(r.dt, r.hr)]
        assert r.calls_count == e.n
        assert e.lo - 1e-9 <= r.p95_delay_s <= e.hi + 1e-9


def test_approx_p95_of_small_and_large_hours(spark):
    rows = [("2026-03-02", "01", 7), *[("2026-03-02", "02", d) for d in (0, 10, 100)]]
    few = spark.createDataFrame(rows, "dt string, hr string, delay_s long")
    many = spark.range(100_000).selectExpr("'2026-03-02' dt", "'03' hr", "id % 1000 as delay_s")
    found = {r.hr: (r.calls_count, round(r.p95_delay_s, 6)) for r in approx_hourly_p95_delay(few.union(many)).collect()}
    assert found["01"] == (1, 7) and found["02"] == (3, 91)
    assert found["03"][0] == 100_000 and 940 <= found["03"][1] <= 960


def test_approx_distinct_journeys_within_tolerance(spark):
    d = tables("sf0.01")
    exact = {(r.dt, r.hr, r.line): r.journeys_count for r in flat_jobs.flat_line_hourly_journeys(spark, d).collect()}
    approx = {(r.dt, r.hr, r.line): r.journeys_estimate
              for r in flat_jobs.approx_line_hourly_journeys(spark, d).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())
