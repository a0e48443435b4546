"""Reference SQL (DuckDB dialect) for the raw-zone listing and manifest jobs, used to test them."""

_SNAPSHOT_PATTERN = r"/source=([^/]+)/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/hr=([0-9]{1,2})/([^/]+)_([0-9]{8}T[0-9]{6}Z)\.json$"

_FILES = f"""
files AS (
  SELECT path, length, modification_time,
    regexp_extract(path, '{_SNAPSHOT_PATTERN}', 1) AS source,
    regexp_extract(path, '{_SNAPSHOT_PATTERN}', 2) AS dt,
    lpad(regexp_extract(path, '{_SNAPSHOT_PATTERN}', 3), 2, '0') AS hr,
    regexp_extract(path, '{_SNAPSHOT_PATTERN}', 5) AS stamp
  FROM zone_files
  WHERE regexp_matches(path, '{_SNAPSHOT_PATTERN}')
    AND regexp_extract(path, '{_SNAPSHOT_PATTERN}', 1) = regexp_extract(path, '{_SNAPSHOT_PATTERN}', 4)
)"""

_MESSAGES = """
messages AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_ts,
    json_extract_string(value, '$.hdfs_path') AS hdfs_path,
    json_extract_string(value, '$.source') AS source,
    json_extract_string(value, '$.feed') AS feed,
    json_extract_string(value, '$.ingest_time_utc') AS ingest_time_utc,
    TRY_CAST(trim(json_extract_string(value, '$.payload_bytes')) AS BIGINT) AS payload_bytes,
    json_extract_string(value, '$.url') AS url
  FROM manifest_events
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.hdfs_path') = 'VARCHAR'
)"""

_DEDUPED = _MESSAGES + """,
deduped AS (
  SELECT hdfs_path, source, feed, ingest_time_utc, payload_bytes, url, "partition", "offset",
         count(*) OVER (PARTITION BY hdfs_path) AS copies
  FROM messages
  QUALIFY row_number() OVER (PARTITION BY hdfs_path ORDER BY broker_ts, "partition", "offset") = 1
)"""

SCAN_RAW_FILES_SQL = "WITH " + _FILES + """
SELECT path, source, dt, hr, length FROM files"""

HOURLY_VOLUME_SQL = "WITH " + _FILES + """
SELECT source, dt, hr, count(*) AS files_count, sum(length)::BIGINT AS total_bytes
FROM files WHERE length > 0 GROUP BY source, dt, hr"""

HOURLY_INGEST_METRICS_SQL = "WITH " + _FILES + """,
counts AS (
  SELECT source, dt, hr, count(*) AS files_count, sum(length)::BIGINT AS total_bytes
  FROM files WHERE length > 0 GROUP BY source, dt, hr
),
timed AS (
  SELECT *, 'estimated_timetable_all' AS feed,
    (strptime(dt || ' ' || hr, '%Y-%m-%d %H') AT TIME ZONE 'UTC') AS time
  FROM counts
)
SELECT source, feed, dt, hr, files_count, total_bytes, time,
  'pt_analytics_hourly,dt=' || regexp_replace(dt, '([,= ])', '\\\\\\1', 'g')
  || ',feed=' || regexp_replace(feed, '([,= ])', '\\\\\\1', 'g')
  || ',hr=' || regexp_replace(hr, '([,= ])', '\\\\\\1', 'g')
  || ',source=' || regexp_replace(source, '([,= ])', '\\\\\\1', 'g')
  || ' files_count=' || files_count || 'i,total_bytes=' || total_bytes || 'i '
  || epoch(time)::BIGINT AS line_protocol
FROM timed"""

BUILD_SNAPSHOT_MANIFEST_SQL = "WITH " + _FILES + """
SELECT source, 'estimated_timetable_all' AS feed,
  substr(stamp, 1, 4) || '-' || substr(stamp, 5, 2) || '-' || substr(stamp, 7, 2) || 'T'
  || substr(stamp, 10, 2) || ':' || substr(stamp, 12, 2) || ':' || substr(stamp, 14, 2) || '+00:00' AS ingest_time_utc,
  length AS payload_bytes, path AS hdfs_path, 'v2/estimated-timetable?LineRef=ALL' AS url
FROM files"""

RAW_ZONE_GAPS_SQL = "WITH " + _FILES + """,
hours AS (
  SELECT DISTINCT source, strptime(dt || ' ' || hr, '%Y-%m-%d %H') AS hour FROM files
),
spans AS (SELECT source, min(hour) AS first, max(hour) AS last FROM hours GROUP BY source),
expected AS (
  SELECT source, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS hour FROM spans
)
SELECT e.source, strftime(e.hour, '%Y-%m-%d') AS dt, strftime(e.hour, '%H') AS hr
FROM expected e ANTI JOIN hours h ON e.source = h.source AND e.hour = h.hour"""

MANIFEST_RECONCILIATION_SQL = "WITH " + _FILES + "," + _MESSAGES + """,
file_paths AS (SELECT DISTINCT path FROM files),
message_paths AS (SELECT DISTINCT hdfs_path AS path FROM messages)
SELECT path, 'unannounced' AS status FROM file_paths WHERE path NOT IN (SELECT path FROM message_paths)
UNION ALL
SELECT path, 'missing_file' AS status FROM message_paths WHERE path NOT IN (SELECT path FROM file_paths)"""

DEDUPE_MANIFEST_EVENTS_SQL = "WITH " + _DEDUPED + """
SELECT hdfs_path, source, feed, ingest_time_utc, payload_bytes, url, "partition", "offset", copies FROM deduped"""

LATE_MANIFEST_EVENTS_SQL = "WITH " + _MESSAGES + """,
timed AS (
  SELECT *, CASE WHEN regexp_matches(trim(ingest_time_utc), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}')
                 THEN TRY_CAST(trim(ingest_time_utc) AS TIMESTAMPTZ) END AS ingest_ts
  FROM messages
)
SELECT "partition", "offset", hdfs_path, ingest_ts, broker_ts,
  (epoch_us(broker_ts) - epoch_us(ingest_ts)) / 1e6 AS lag_s
FROM timed WHERE ingest_ts IS NOT NULL AND (epoch_us(broker_ts) - epoch_us(ingest_ts)) / 1e6 > 600"""

MANIFEST_HOURLY_VOLUME_SQL = "WITH " + _DEDUPED + """,
timed AS (
  SELECT *, CASE WHEN regexp_matches(trim(ingest_time_utc), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}')
                 THEN TRY_CAST(trim(ingest_time_utc) AS TIMESTAMPTZ) END AS ingest_ts
  FROM deduped
)
SELECT source, strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, strftime(ingest_ts AT TIME ZONE 'UTC', '%H') AS hr,
  count(*) AS files_count, sum(payload_bytes)::BIGINT AS total_bytes
FROM timed WHERE ingest_ts IS NOT NULL GROUP BY ALL"""

SNAPSHOT_SIZE_MISMATCHES_SQL = "WITH " + _FILES + """,
latest AS (
  SELECT hdfs_path, payload_bytes, error_class FROM poll_log WHERE hdfs_path IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hdfs_path ORDER BY started_ts DESC) = 1
),
joined AS (
  SELECT f.path, f.source, f.dt, f.hr, f.length, l.payload_bytes, l.error_class,
    CASE WHEN l.hdfs_path IS NULL THEN 'unlogged'
         WHEN f.length = 0 THEN 'empty'
         WHEN f.length < l.payload_bytes THEN 'partial'
         WHEN f.length > l.payload_bytes THEN 'oversized' END AS status
  FROM files f LEFT JOIN latest l ON l.hdfs_path = f.path
)
SELECT * FROM joined WHERE status IS NOT NULL"""

PUBLISH_SNAPSHOT_MANIFEST_SQL = """
WITH manifest AS (""" + BUILD_SNAPSHOT_MANIFEST_SQL + """)
SELECT hdfs_path,
  json_object('source', source, 'feed', feed, 'ingest_time_utc', ingest_time_utc, 'payload_bytes', payload_bytes,
              'hdfs_path', hdfs_path, 'url', url)::VARCHAR AS value
FROM manifest"""
