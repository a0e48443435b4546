"""Reference SQL (DuckDB dialect) for the collection-log jobs, used to test them."""

_HEALTH = """
health AS (
  SELECT poll_id, started_ts AS time, source, feed, payload_bytes,
    (epoch_us(fetched_ts) - epoch_us(started_ts)) // 1000 AS fetch_ms,
    (epoch_us(stored_ts) - epoch_us(store_start_ts)) // 1000 AS hdfs_ms,
    (epoch_us(finished_ts) - epoch_us(started_ts)) // 1000 AS total_ms,
    kafka_partition, kafka_offset,
    CASE WHEN error_class IS NULL THEN 1 ELSE 0 END AS success
  FROM poll_log
)"""

POLL_HEALTH_POINTS_SQL = "WITH " + _HEALTH + """
SELECT poll_id, time, source, feed, payload_bytes, fetch_ms, hdfs_ms, total_ms, kafka_partition, kafka_offset, success
FROM health"""

ENCODE_HEALTH_LINE_PROTOCOL_SQL = "WITH " + _HEALTH + """
SELECT poll_id,
  'pipeline_health,feed=' || regexp_replace(feed, '([,= ])', '\\\\\\1', 'g')
  || ',source=' || regexp_replace(source, '([,= ])', '\\\\\\1', 'g') || ' '
  || concat_ws(',',
       CASE WHEN fetch_ms IS NOT NULL THEN 'fetch_ms=' || fetch_ms || 'i' END,
       CASE WHEN hdfs_ms IS NOT NULL THEN 'hdfs_ms=' || hdfs_ms || 'i' END,
       CASE WHEN kafka_offset IS NOT NULL THEN 'kafka_offset=' || kafka_offset || 'i' END,
       CASE WHEN kafka_partition IS NOT NULL THEN 'kafka_partition=' || kafka_partition || 'i' END,
       CASE WHEN payload_bytes IS NOT NULL THEN 'payload_bytes=' || payload_bytes || 'i' END,
       'success=' || success || 'i')
  || ' ' || (epoch_us(time) * 1000) AS line_protocol
FROM health"""

CLASSIFY_POLL_FAILURES_SQL = """
SELECT poll_id, started_ts,
  CASE error_class WHEN 'HTTPError' THEN 'http' WHEN 'CalledProcessError' THEN 'hdfs' ELSE 'other' END AS kind,
  error_class,
  CASE WHEN error_class = 'HTTPError' THEN http_status END AS http_status,
  CASE WHEN error_class = 'HTTPError' THEN left(error_text, 300) END AS body
FROM poll_log WHERE error_class IS NOT NULL"""

HOURLY_POLL_OUTCOMES_SQL = """
SELECT source, strftime(started_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, strftime(started_ts AT TIME ZONE 'UTC', '%H') AS hr,
  count(*) AS attempts,
  count(*) FILTER (WHERE error_class IS NULL) AS successes,
  count(*) FILTER (WHERE error_class = 'HTTPError') AS http_errors,
  count(*) FILTER (WHERE error_class = 'CalledProcessError') AS hdfs_errors,
  count(*) FILTER (WHERE error_class IS NOT NULL AND error_class NOT IN ('HTTPError', 'CalledProcessError')) AS other_errors
FROM poll_log GROUP BY ALL"""

HOURLY_POLL_LATENCY_SQL = "WITH " + _HEALTH + """
SELECT source, strftime(time AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, strftime(time AT TIME ZONE 'UTC', '%H') AS hr,
  count(*) AS polls,
  quantile_cont(fetch_ms, 0.5) AS fetch_ms_p50, quantile_cont(fetch_ms, 0.95) AS fetch_ms_p95,
  quantile_cont(total_ms, 0.5) AS total_ms_p50, quantile_cont(total_ms, 0.95) AS total_ms_p95
FROM health WHERE success = 1 GROUP BY ALL"""
