"""Reference SQL (DuckDB dialect) for the jobs that compare routes and stages of the feed, used to test them."""

from transitlake.plans.flat_sql import _HOURLY
from transitlake.plans.snapshot_sql import _RECORDS
from transitlake.plans.zone_sql import _FILES, _MESSAGES

FEED_OUTAGES_SQL = """
WITH marked AS (
  SELECT *, count(*) FILTER (error_class IS NULL) OVER w AS successes, lead(started_ts) OVER w AS next_ts
  FROM poll_log WINDOW w AS (PARTITION BY source ORDER BY started_ts, poll_id)
)
SELECT source, arg_min(poll_id, (started_ts, poll_id)) AS first_poll_id, min(started_ts) AS outage_start,
  arg_max(struct_pack(t := next_ts), (started_ts, poll_id)).t AS recovered_ts, count(*) AS failed_attempts
FROM marked WHERE error_class IS NOT NULL GROUP BY source, successes"""

FLAT_ROUTE_RECONCILIATION_SQL = "WITH " + _RECORDS + "," + _HOURLY + """,
a AS (SELECT DISTINCT dt, hr, line, journey FROM valid_lines WHERE journey IS NOT NULL),
b AS (SELECT DISTINCT dt, hr, line, journey FROM hourly WHERE line <> '' AND journey IS NOT NULL)
SELECT dt, hr, line, count(a.journey) AS snapshot_journeys, count(b.journey) AS flat_journeys,
  count(*) FILTER (a.journey IS NOT NULL AND b.journey IS NOT NULL) AS shared_journeys
FROM a FULL JOIN b USING (dt, hr, line, journey) GROUP BY dt, hr, line"""

_LISTED = r"/source=([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hr=([0-9]{1,2})/([^/]+)_[^/]*\.json$"

FEED_LOSS_REPORT_SQL = "WITH " + _RECORDS + "," + _FILES + "," + _MESSAGES + f""",
announced AS (
  SELECT DISTINCT hdfs_path, regexp_extract(hdfs_path, '{_LISTED}', 1) AS source, regexp_extract(hdfs_path, '{_LISTED}', 2) AS dt,
    lpad(regexp_extract(hdfs_path, '{_LISTED}', 3), 2, '0') AS hr
  FROM messages WHERE regexp_matches(hdfs_path, '{_LISTED}')
),
counted AS (
  SELECT source, strftime(started_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, strftime(started_ts AT TIME ZONE 'UTC', '%H') AS hr,
    'attempts' AS stage, count(*) AS n FROM poll_log GROUP BY ALL
  UNION ALL SELECT source, dt, hr, 'stored', count(*) FROM files GROUP BY ALL
  UNION ALL SELECT source, dt, hr, 'announced', count(*) FROM announced GROUP BY ALL
  UNION ALL SELECT source, strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d'), strftime(ingest_ts AT TIME ZONE 'UTC', '%H'), 'delivered', count(*) FROM snaps GROUP BY ALL
  UNION ALL SELECT s.source, r.dt, r.hr, 'records', count(*) FROM records r JOIN snaps s USING (snapshot_id) GROUP BY ALL
),
total AS (SELECT source, dt, hr, stage, n FROM counted)
SELECT source, dt, hr, coalesce(sum(n) FILTER (stage = 'attempts'), 0)::BIGINT AS attempts, coalesce(sum(n) FILTER (stage = 'stored'), 0)::BIGINT AS stored_files,
  coalesce(sum(n) FILTER (stage = 'announced'), 0)::BIGINT AS announced_files, coalesce(sum(n) FILTER (stage = 'delivered'), 0)::BIGINT AS delivered_snapshots,
  coalesce(sum(n) FILTER (stage = 'records'), 0)::BIGINT AS journey_records
FROM total GROUP BY source, dt, hr"""

STREAM_MANIFEST_INGEST_SQL = "WITH " + _RECORDS + "," + _MESSAGES + """,
paths AS (SELECT DISTINCT hdfs_path FROM messages),
stored AS (SELECT snapshot_id, hdfs_path FROM snaps WHERE payload IS NOT NULL),
counts AS (SELECT hdfs_path, count(*) AS n FROM records JOIN stored USING (snapshot_id) GROUP BY hdfs_path)
SELECT hdfs_path, CASE WHEN hdfs_path IN (SELECT hdfs_path FROM stored) THEN 'loaded' ELSE 'missing' END AS status, coalesce(n, 0) AS records_count
FROM paths LEFT JOIN counts USING (hdfs_path)"""
