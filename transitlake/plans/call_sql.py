"""Reference SQL (DuckDB dialect) for the stop-call jobs, used to test them."""

from transitlake.plans.snapshot_sql import _CALLS

_REPORTS = "WITH " + _CALLS + """,
reports AS (
  SELECT c.*, d.ingest_ts FROM timed_calls c JOIN docs d USING (snapshot_id)
  WHERE line <> '' AND journey IS NOT NULL AND call_order IS NOT NULL AND aimed_ts IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY line, journey, call_order
    ORDER BY ingest_ts DESC, snapshot_id DESC, aimed_ts DESC, expected_ts DESC NULLS LAST, status DESC NULLS LAST, stop DESC NULLS LAST) AS recency
  FROM reports
),
last_reports AS (SELECT * FROM ranked WHERE recency = 1)"""

LINE_PUNCTUALITY_SQL = _REPORTS + """
SELECT strftime(aimed_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, line, count(*) AS calls_count,
  count(*) FILTER (status = 'onTime') AS on_time_count,
  count(*) FILTER (status = 'delayed') AS delayed_count,
  count(*) FILTER (status = 'cancelled') AS cancelled_count,
  count(*) FILTER (status IS NULL OR status NOT IN ('onTime', 'delayed', 'cancelled')) AS other_count,
  avg((epoch_us(expected_ts) - epoch_us(aimed_ts)) / 1e6) AS avg_delay_s
FROM last_reports GROUP BY ALL"""

PREDICTION_ACCURACY_SQL = _REPORTS + """,
errors AS (
  SELECT r.line, floor((epoch_us(l.expected_ts) - epoch_us(r.ingest_ts)) / 6e7)::BIGINT AS lead_minutes,
    (epoch_us(r.expected_ts) - epoch_us(l.expected_ts)) / 1e6 AS error_s
  FROM reports r JOIN last_reports l USING (line, journey, call_order)
  WHERE r.snapshot_id <> l.snapshot_id AND r.ingest_ts <= l.expected_ts AND r.expected_ts IS NOT NULL
)
SELECT line, lead_minutes, count(*) AS predictions_count, avg(error_s) AS avg_error_s, avg(abs(error_s)) AS avg_abs_error_s
FROM errors GROUP BY ALL"""

CALL_CHANGE_HISTORY_SQL = _REPORTS + """,
states AS (
  SELECT * FROM ranked
  QUALIFY row_number() OVER (PARTITION BY line, journey, call_order, snapshot_id ORDER BY recency) = 1
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR aimed_ts IS DISTINCT FROM lag(aimed_ts) OVER w
    OR expected_ts IS DISTINCT FROM lag(expected_ts) OVER w OR status IS DISTINCT FROM lag(status) OVER w AS changed
  FROM states WINDOW w AS (PARTITION BY line, journey, call_order ORDER BY ingest_ts, snapshot_id)
),
numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (PARTITION BY line, journey, call_order ORDER BY ingest_ts, snapshot_id) AS version FROM marked
),
versions AS (
  SELECT line, journey, call_order, version, any_value(aimed_ts) AS aimed_ts, any_value(expected_ts) AS expected_ts,
    any_value(status) AS status, min(ingest_ts) AS valid_from, count(*) AS snapshots_count
  FROM numbered GROUP BY line, journey, call_order, version
)
SELECT *, lead(valid_from) OVER (PARTITION BY line, journey, call_order ORDER BY version) AS valid_to FROM versions"""

SEGMENT_DELAY_GROWTH_SQL = _REPORTS + """,
runs AS (
  SELECT a.stop AS from_stop, b.stop AS to_stop, (epoch_us(b.expected_ts) - epoch_us(a.expected_ts)) / 1e6 AS run_s,
    (epoch_us(b.aimed_ts) - epoch_us(a.aimed_ts)) / 1e6 AS planned_s
  FROM last_reports a JOIN last_reports b ON a.line = b.line AND a.journey = b.journey AND b.call_order = a.call_order + 1
  WHERE a.stop <> '' AND b.stop <> '' AND a.expected_ts IS NOT NULL AND b.expected_ts IS NOT NULL
)
SELECT from_stop, to_stop, count(*) AS runs_count, avg(run_s) AS avg_run_s, avg(run_s - planned_s) AS avg_growth_s FROM runs GROUP BY ALL"""

STOP_DELAY_MAP_SQL = "WITH " + _CALLS + """,
newest AS (
  SELECT * FROM stops QUALIFY row_number() OVER (PARTITION BY stop_point_ref ORDER BY published_ts DESC, stop_version_id DESC) = 1
),
measured AS (
  SELECT stop AS stop_point_ref, count(*) AS calls_count, avg(delay_s) AS avg_delay_s, quantile_cont(delay_s, 0.95) AS p95_delay_s
  FROM delays WHERE stop <> '' GROUP BY stop
)
SELECT m.stop_point_ref, stop_name, area, latitude, longitude, calls_count, avg_delay_s, p95_delay_s
FROM measured m LEFT JOIN newest USING (stop_point_ref)"""
