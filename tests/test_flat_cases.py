"""Pre-flattened vehicle records: hour keys from paths, lines, modes and journey ids.

The records and paths here are made up for the test.
"""

import pytest

from tests.tables import flat_path, ts, write_table
from transitlake.plans import flat_jobs as jobs

P07 = flat_path("capital_rt", "2026-01-16", "07")
P7 = flat_path("capital_rt", "2026-01-16", "7", "20260116T071000Z")
BACKFILL = "hdfs://nn/data/transit/flat/source=capital_rt/backfill/capital_rt_20260116T071000Z.json"

RECORDS = [
    (P07, {"value": "A"}, ["bus"], '{"value": "J1"}'),
    (P07, {"value": "A"}, ["rail", "tram"], "J1"),
    (P7, {"value": "B"}, [], None),
    (P7, {"value": "C"}, None, '{"other": 1}'),
    (P07, {"value": ""}, ["bus"], "J9"),
    (P07, None, [None], "J8"),
    (BACKFILL, {"value": "A"}, ["bus"], "J7"),
]


@pytest.fixture(scope="module")
def records(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("flat"))
    rows = [{"record_path": p, "line_ref": line, "vehicle_mode": modes, "dated_vehicle_journey_ref": ref,
             "recorded_at_time": "2026-01-16T08:05:00+01:00", "destination_name": "Gare",
             "received_ts": ts("2026-01-16 07:30:00")} for p, line, modes, ref in RECORDS]
    rows.append(dict(rows[0]))
    write_table(spark, folder, "vehicle_records", rows)
    return folder


def test_keys_accept_one_digit_hours(spark, records):
    keys = {r.record_path: (r.source, r.dt, r.hr, r.complete) for r in jobs.partition_keys(spark, records).collect()}
    assert keys[P07] == ("capital_rt", "2026-01-16", "07", True)
    assert keys[P7] == ("capital_rt", "2026-01-16", "07", True)
    assert keys[BACKFILL] == ("capital_rt", None, None, False)


def test_journey_ids(spark, records):
    journeys = [r.journey for r in jobs.read_flat_records(spark, records).collect()]
    assert sorted(journeys, key=repr) == sorted(["J1", "J1", "J1", None, '{"other": 1}', "J9", "J8", "J7"], key=repr)


def test_line_counts_skip_rows_without_hour(spark, records):
    events = {r.line: r.events_count for r in jobs.flat_line_hourly_events(spark, records).collect()}
    assert events == {"A": 3, "B": 1, "C": 1}
    journeys = {r.line: r.journeys_count for r in jobs.flat_line_hourly_journeys(spark, records).collect()}
    assert journeys == {"A": 1, "B": 0, "C": 1}
    top = jobs.flat_top_lines_per_hour(spark, records, n=2).collect()
    assert [(r.line, r.events_count) for r in top] == [("A", 3), ("B", 1)]


def test_modes_with_and_without_empty_lists(spark, records):
    modes = {r.mode: r.events_count for r in jobs.flat_mode_hourly_events(spark, records).collect()}
    assert modes == {"bus": 3, "rail": 1, "tram": 1, "UNKNOWN": 3}
    literal = [r.mode for r in jobs.explode_modes_literal(spark, records).collect()]
    assert sorted(literal) == sorted(["bus", "rail", "tram", "bus", "UNKNOWN", "bus", "bus"])
    assert len(jobs.explode_modes(spark, records).collect()) == 9


def test_completeness(spark, records):
    row = jobs.completeness_counts(spark, records).collect()[0]
    assert (row.rows_total, row.line_present, row.modes_present, row.journey_present) == (8, 7, 7, 7)


def test_materialized_records_set_aside_rows_without_hour(spark, records, scratch):
    out = jobs.materialize_flat_records(spark, records, output=f"{scratch}/flat")
    rows = out.collect()
    assert len(rows) == 7
    assert {str(r.recorded_at) for r in rows} == {"2026-01-16 07:05:00"}
    held = spark.read.parquet(f"{scratch}/flat/zone=quarantine").collect()
    assert [r.record_path for r in held] == [BACKFILL]
    again = jobs.materialize_flat_records(spark, records, output=f"{scratch}/flat")
    assert again.count() == 7


def test_incremental_upsert_equals_full_count(spark, records, scratch):
    table = f"{scratch}/line-hourly"
    first = {(r.line, r.events_count) for r in jobs.incremental_line_hourly_upsert(spark, records, table).collect()}
    again = {(r.line, r.events_count) for r in jobs.incremental_line_hourly_upsert(spark, records, table).collect()}
    assert first == again == {("A", 3), ("B", 1), ("C", 1)}


def test_sample_is_repeatable_and_keeps_whole_journeys(spark, records):
    a = jobs.sampled_line_counts(spark, records, fraction=0.5, seed="s").collect()
    b = jobs.sampled_line_counts(spark, records, fraction=0.5, seed="s").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    full = jobs.sampled_line_counts(spark, records, fraction=1.0).collect()
    assert {(r.line, r.sampled_events) for r in full} == {("A", 3), ("B", 1), ("C", 1)}
