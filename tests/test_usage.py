"""Journeys over longer spans, unusual hours, and delay percentiles kept up to date, against direct computations."""

import collections
import datetime as dt
import math
import statistics

from pyspark.sql import functions as F

from tests.conftest import tables
from tests.test_streaming import SOURCE, run_in_two_goes
from transitlake.operators import activity, delay, usage
from transitlake.plans import flat_jobs, snapshot_jobs
from transitlake.sources.flat import flat_records, read_vehicle_records
from transitlake.streaming import jobs as stream


def within(found, n):
    return abs(found - n) <= max(2, 0.05 * n)


def test_journeys_by_day_and_week(spark, scratch):
    for folder in (SOURCE, tables("sf0.01")):
        exact = collections.defaultdict(set)
        for r in activity.valid_lines(flat_records(read_vehicle_records(spark, folder))).where("dt is not null and hr is not null").select("dt", "line", "journey").distinct().collect():
            try:
                day = dt.date.fromisoformat(r.dt)
            except ValueError:
                continue
            for period, start in (("day", day), ("week", day - dt.timedelta(day.weekday()))):
                exact[period, str(start), r.line] |= {r.journey} - {None}
        found = {(r.period, r.start_dt, r.line): r.journeys_estimate for r in flat_jobs.line_journeys_by_period(spark, folder).collect()}
        assert found.keys() == exact.keys() and all(within(found[k], len(v)) for k, v in exact.items())


def test_journeys_of_a_range_of_hours_with_late_and_repeated_records(spark, scratch):
    rows = lambda day, hr, ids, line="A": [(day, hr, line, j) for j in ids]
    first = rows("2026-03-02", "22", ["1", "2", ""]) + rows("2026-03-03", "01", ["2", "3", None]) + rows("2026-03-03", "05", ["9"])
    late = rows("2026-03-02", "22", ["2", "7"]) + rows("2026-03-03", "00", [None], "B")
    for i, batch in enumerate((first, late, late)):
        flat_jobs.store_line_journeys(spark.createDataFrame(batch, "dt string, hr string, line string, journey string"), f"{scratch}/t", i)
    between = lambda *hours: {r.line: r.journeys_estimate for r in flat_jobs.line_journeys_between(spark, f"{scratch}/t", *hours).collect()}
    assert between("2026-03-02 22", "2026-03-03 05") == {"A": 5, "B": 0}
    assert between("2026-03-02 22", "2026-03-02 23") == {"A": 4}


def test_drops_against_medians_of_earlier_days(spark):
    counts = {"A": [6, 6, 5, 2, None, 9, 0, 1, 6, 6], "B": [4, 0, 4, 0, None, 0, 4, 4, 1, 0], "C": [2, 2, 2, 2, None, 2, 2, 2, 0, 0]}  # None: no records at all
    days = [str(dt.date(2026, 2, 25) + dt.timedelta(i)) for i in range(10)]
    rows = [(d, "07", line, f"j{k}") for line, ns in counts.items() for d, n in zip(days, ns) for k in range(n or 0)] * 2
    rows += [(d, "07", None, "x") for i, d in enumerate(days) if i != 4] + [("2026-02-30", "07", "A", "x"), (days[0], "31", "A", "x")]
    want = {}
    for line, ns in counts.items():
        for i, n in enumerate(ns):
            earlier = [x for x in ns[max(0, i - 7) : i] if x is not None]
            if n is not None and earlier and (usual := statistics.median(earlier)) >= 3 and n < usual / 2:
                want[days[i], "07", line] = (n, usual)
    records = spark.createDataFrame(rows, "dt string, hr string, line string, journey string")
    found = {(r.dt, r.hr, r.line): (r.journeys_count, r.usual_journeys) for r in usage.activity_drops(records).collect()}
    assert found == want and len(want) >= 4


def near_p95(p95, delays):
    delays = sorted(delays)
    n = len(delays)
    return delays[max(1, math.floor(0.94 * n)) - 1] <= p95 <= delays[math.ceil(0.96 * n) - 1]


def test_p95_stream(spark, scratch):
    result = run_in_two_goes(spark, scratch, "feed_snapshots", "received_ts", stream.stream_hourly_p95_delay)
    exact = collections.defaultdict(list)
    for r in delay.call_delays(snapshot_jobs.flatten_estimated_calls(spark, SOURCE)).collect():
        exact[r.dt, r.hr].append(r.delay_s)
    found = {(r.dt, r.hr): r for r in result.collect()}
    assert found.keys() == exact.keys()
    assert all(found[k].calls_count == len(v) and near_p95(found[k].p95_delay_s, v) for k, v in exact.items())


def test_merged_delay_summaries_keep_their_error(spark):
    rows = spark.range(60_000).select(F.lit("2026-03-02").alias("dt"), (F.col("id") % 3).cast("string").alias("hr"), (F.col("id") * F.col("id") % 7919).cast("double").alias("delay_s"))
    rows = rows.union(spark.createDataFrame([("2026-03-02", "few", 5.5), ("2026-03-02", "few", -2.0)], rows.schema))
    merged = None
    for part in range(4):  # the highest delays come last
        merged = delay.add_summaries(merged, delay.delay_summaries(rows.where(F.floor(F.col("delay_s") / 2000) == part)).unionByName(
            delay.delay_summaries(rows.where((F.col("delay_s") < 0) & F.lit(part == 0)))))
    exact = collections.defaultdict(list)
    for r in rows.collect():
        exact[r.hr].append(r.delay_s)
    for r in merged.select("hr", "calls_count", F.kll_sketch_get_quantile_double("delays", F.lit(0.95)).alias("p95")).collect():
        assert r.calls_count == len(exact[r.hr]) and near_p95(r.p95, exact[r.hr])
