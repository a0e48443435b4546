"""Reference SQL (DuckDB dialect) for the snapshot jobs, used to test them.

DuckDB flattens the documents with its own JSON path functions (nested
``[*]`` wildcards), independently of the Spark parsing under test.
"""

_DOCS = """
snaps AS (
  SELECT * FROM feed_snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY received_ts) = 1
),
docs AS (
  SELECT snapshot_id, ingest_ts, received_ts, hdfs_path, payload,
    strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
    strftime(ingest_ts AT TIME ZONE 'UTC', '%H') AS hr
  FROM snaps
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload, '$.Siri') = 'OBJECT'
)"""


def _journey(prefix: str) -> str:
    """line, journey and modes of the journey object at JSON path ``prefix`` of column ``j``."""
    return f"""
    json_extract_string(j, '{prefix}.LineRef.value') AS line,
    CASE json_type(j, '{prefix}.DatedVehicleJourneyRef')
      WHEN 'OBJECT' THEN json_extract_string(j, '{prefix}.DatedVehicleJourneyRef.value')
      WHEN 'VARCHAR' THEN json_extract_string(j, '{prefix}.DatedVehicleJourneyRef') END AS journey,
    CASE json_type(j, '{prefix}.VehicleMode')
      WHEN 'ARRAY' THEN CAST(json_extract(j, '{prefix}.VehicleMode') AS VARCHAR[]) END AS modes"""


_VM_PATH = "$.Siri.ServiceDelivery.VehicleMonitoringDelivery[*].VehicleActivity[*]"
_SM_PATH = "$.Siri.ServiceDelivery.StopMonitoringDelivery[*].MonitoredStopVisit[*]"
_ET_PATH = "$.Siri.ServiceDelivery.EstimatedTimetableDelivery[*].EstimatedJourneyVersionFrame[*].EstimatedVehicleJourney[*]"

_BRANCH_RECORDS = """
{name} AS (
  SELECT snapshot_id, dt, hr, '{branch}' AS branch, {columns}
  FROM (SELECT snapshot_id, dt, hr, unnest(json_extract(payload, '{path}')) AS j FROM docs)
)"""

_RECORDS = _DOCS + "," + _BRANCH_RECORDS.format(
    name="vm", branch="VM", path=_VM_PATH, columns=_journey("$.MonitoredVehicleJourney")) + "," + \
    _BRANCH_RECORDS.format(name="sm", branch="SM", path=_SM_PATH, columns=_journey("$.MonitoredVehicleJourney")) + \
    "," + _BRANCH_RECORDS.format(name="et", branch="ET", path=_ET_PATH, columns=_journey("$")) + """,
records AS (SELECT * FROM et UNION ALL SELECT * FROM vm UNION ALL SELECT * FROM sm),
valid_lines AS (SELECT * FROM records WHERE line IS NOT NULL AND line <> ''),
mode_rows AS (
  SELECT dt, hr, journey, coalesce(m, 'UNKNOWN') AS mode
  FROM (SELECT dt, hr, journey, unnest(CASE WHEN len(modes) > 0 THEN modes ELSE [NULL::VARCHAR] END) AS m FROM records)
)"""

_ISO = """CASE WHEN regexp_matches(trim({x}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}')
                  THEN TRY_CAST(trim({x}) AS TIMESTAMPTZ) END"""

_CALLS = _DOCS + """,
journeys AS (
  SELECT snapshot_id, dt, hr, j FROM (SELECT snapshot_id, dt, hr, unnest(json_extract(payload, '""" + _ET_PATH + """')) AS j FROM docs)
),
calls AS (
  SELECT snapshot_id, dt, hr, """ + _journey("$") + """, c
  FROM (SELECT snapshot_id, dt, hr, j, unnest(json_extract(j, '$.EstimatedCalls.EstimatedCall[*]')) AS c FROM journeys)
),
timed_calls AS (
  SELECT snapshot_id, dt, hr, line, journey,
    TRY_CAST(json_extract(c, '$.Order') AS INTEGER) AS call_order,
    """ + _ISO.format(x="json_extract_string(c, '$.AimedDepartureTime')") + """ AS aimed_ts,
    """ + _ISO.format(x="json_extract_string(c, '$.ExpectedDepartureTime')") + """ AS expected_ts,
    json_extract_string(c, '$.DepartureStatus') AS status,
    json_extract_string(c, '$.StopPointRef.value') AS stop
  FROM calls
),
delays AS (
  SELECT dt, hr, line, stop, (epoch_us(expected_ts) - epoch_us(aimed_ts)) / 1e6 AS delay_s
  FROM timed_calls WHERE aimed_ts IS NOT NULL AND expected_ts IS NOT NULL
)"""


def _branch_query(name: str) -> str:
    return "WITH " + _RECORDS + f"\nSELECT snapshot_id, dt, hr, line, journey, modes FROM {name}"


FLATTEN_VEHICLE_MONITORING_SQL = _branch_query("vm")
FLATTEN_STOP_MONITORING_SQL = _branch_query("sm")
FLATTEN_ESTIMATED_TIMETABLE_SQL = _branch_query("et")

FLATTEN_ESTIMATED_CALLS_SQL = "WITH " + _CALLS + """
SELECT snapshot_id, dt, hr, line, journey, call_order, aimed_ts, expected_ts, status FROM timed_calls"""

MATERIALIZE_JOURNEY_RECORDS_SQL = "WITH " + _RECORDS + """
SELECT snapshot_id, dt, hr, branch, line, journey, modes FROM records"""

LINE_HOURLY_EVENTS_SQL = "WITH " + _RECORDS + """
SELECT dt, hr, line, count(*) AS events_count FROM valid_lines GROUP BY dt, hr, line"""

LINE_HOURLY_JOURNEYS_SQL = "WITH " + _RECORDS + """
SELECT dt, hr, line, count(DISTINCT journey) AS journeys_count FROM valid_lines GROUP BY dt, hr, line"""

MODE_HOURLY_EVENTS_SQL = "WITH " + _RECORDS + """
SELECT dt, hr, mode, count(*) AS events_count FROM mode_rows GROUP BY dt, hr, mode"""

MODE_HOURLY_JOURNEYS_SQL = "WITH " + _RECORDS + """
SELECT dt, hr, mode, count(*) AS journeys_count FROM mode_rows GROUP BY dt, hr, mode"""

MODE_HOURLY_DISTINCT_JOURNEYS_SQL = "WITH " + _RECORDS + """
SELECT dt, hr, mode, count(DISTINCT journey) AS journeys_count FROM mode_rows GROUP BY dt, hr, mode"""

TOP_LINES_PER_HOUR_SQL = "WITH " + _RECORDS + """,
counts AS (SELECT dt, hr, line, count(*) AS events_count FROM valid_lines GROUP BY dt, hr, line)
SELECT dt, hr, line, events_count FROM counts
QUALIFY row_number() OVER (PARTITION BY dt, hr ORDER BY events_count DESC, line) <= 10"""

TOP_LINES_BY_JOURNEYS_SQL = "WITH " + _RECORDS + """,
counts AS (SELECT dt, hr, line, count(DISTINCT journey) AS journeys_count FROM valid_lines GROUP BY dt, hr, line)
SELECT dt, hr, line, journeys_count FROM counts
QUALIFY row_number() OVER (PARTITION BY dt, hr ORDER BY journeys_count DESC, line) <= 10"""

JOURNEY_SIGHTINGS_SQL = "WITH " + _RECORDS + """
SELECT dt, hr, journey, count(DISTINCT snapshot_id) AS snapshots_count, count(*) AS observations
FROM records WHERE journey IS NOT NULL GROUP BY dt, hr, journey"""

LINE_MODE_HOURLY_METRICS_SQL = "WITH " + _RECORDS + """,
points AS (
  SELECT 'line' AS kind, dt, hr, line AS dimension, count(DISTINCT journey) AS journeys_count
  FROM valid_lines GROUP BY dt, hr, line
  UNION ALL
  SELECT 'mode' AS kind, dt, hr, mode AS dimension, count(*) AS journeys_count FROM mode_rows GROUP BY dt, hr, mode
)
SELECT kind, dt, hr, dimension, journeys_count,
  (strptime(dt || ' ' || hr, '%Y-%m-%d %H') AT TIME ZONE 'UTC') AS time
FROM points"""

BACKFILL_LINE_MODE_METRICS_SQL = LINE_MODE_HOURLY_METRICS_SQL + " WHERE dimension <> ''"

HOURLY_AVG_DELAY_SQL = "WITH " + _CALLS + """
SELECT dt, hr, count(*) AS calls_count, avg(delay_s) AS avg_delay_s FROM delays GROUP BY dt, hr"""

HOURLY_P95_DELAY_SQL = "WITH " + _CALLS + """
SELECT dt, hr, quantile_cont(delay_s, 0.95) AS p95_delay_s FROM delays GROUP BY dt, hr"""

DELAY_HOURLY_METRICS_SQL = "WITH " + _CALLS + """
SELECT dt, hr, count(*) AS calls_count, avg(delay_s) AS avg_delay_s, quantile_cont(delay_s, 0.95) AS p95_delay_s,
  (strptime(dt || ' ' || hr, '%Y-%m-%d %H') AT TIME ZONE 'UTC') AS time
FROM delays GROUP BY dt, hr"""

_PRESENT = "coalesce(json_type(payload, '$.Siri.ServiceDelivery.{b}') NOT IN ('NULL'), false)"

BRANCH_PRESENCE_SQL = "WITH " + _DOCS + f"""
SELECT count(*) FILTER (WHERE {_PRESENT.format(b='VehicleMonitoringDelivery')}) AS vmd_count,
       count(*) FILTER (WHERE {_PRESENT.format(b='StopMonitoringDelivery')}) AS smd_count,
       count(*) FILTER (WHERE {_PRESENT.format(b='EstimatedTimetableDelivery')}) AS etd_count
FROM docs"""

SNAPSHOT_RECORD_COUNTS_SQL = """
WITH snaps AS (
  SELECT * FROM feed_snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY received_ts) = 1
),
parsed AS (
  SELECT snapshot_id, payload,
    CASE WHEN payload IS NOT NULL AND json_valid(payload)
         THEN coalesce(json_type(CASE WHEN json_valid(payload) THEN payload ELSE '{}' END, '$.Siri') = 'OBJECT', false)
         ELSE false END AS parsed
  FROM snaps
)
SELECT snapshot_id, parsed,
  len(json_extract(CASE WHEN parsed THEN payload ELSE '{}' END, '""" + _VM_PATH + """'))::BIGINT AS vm_records,
  len(json_extract(CASE WHEN parsed THEN payload ELSE '{}' END, '""" + _SM_PATH + """'))::BIGINT AS sm_records,
  len(json_extract(CASE WHEN parsed THEN payload ELSE '{}' END, '""" + _ET_PATH + """'))::BIGINT AS et_records,
  len(json_extract(CASE WHEN parsed THEN payload ELSE '{}' END, '""" + _ET_PATH + """.EstimatedCalls.EstimatedCall[*]'))::BIGINT AS calls
FROM parsed"""

VALIDATE_SNAPSHOT_PAYLOADS_SQL = """
WITH snaps AS (
  SELECT * FROM feed_snapshots QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY received_ts) = 1
),
decided AS (
  SELECT snapshot_id, hdfs_path,
    CASE
      WHEN payload IS NULL THEN 'null_payload'
      WHEN regexp_matches(payload, '^\\s*$') THEN 'empty'
      WHEN NOT json_valid(payload) THEN 'malformed_json'
      WHEN json_type(payload) <> 'OBJECT' OR coalesce(json_type(payload, '$.Siri'), '') <> 'OBJECT' THEN 'no_siri_root'
      WHEN coalesce(json_type(payload, '$.Siri.ServiceDelivery'), '') <> 'OBJECT'
        OR NOT (coalesce(json_type(payload, '$.Siri.ServiceDelivery.VehicleMonitoringDelivery') <> 'NULL', false)
             OR coalesce(json_type(payload, '$.Siri.ServiceDelivery.StopMonitoringDelivery') <> 'NULL', false)
             OR coalesce(json_type(payload, '$.Siri.ServiceDelivery.EstimatedTimetableDelivery') <> 'NULL', false))
        THEN 'no_delivery'
    END AS reason
  FROM snaps
)
SELECT snapshot_id, hdfs_path, reason IS NULL AS valid, reason FROM decided"""

LATE_SNAPSHOT_DELIVERIES_SQL = """
WITH firsts AS (
  SELECT snapshot_id, min(ingest_ts) AS ingest_ts, min(received_ts) AS received_ts FROM feed_snapshots GROUP BY snapshot_id
)
SELECT snapshot_id, ingest_ts, received_ts, (epoch_us(received_ts) - epoch_us(ingest_ts)) / 1e6 AS lag_s
FROM firsts WHERE (epoch_us(received_ts) - epoch_us(ingest_ts)) / 1e6 > 600"""

JOURNEY_OBSERVED_SPAN_SQL = "WITH " + _RECORDS + """,
timed AS (SELECT r.journey, r.snapshot_id, d.ingest_ts FROM records r JOIN docs d USING (snapshot_id))
SELECT journey, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
  count(DISTINCT snapshot_id) AS snapshots_count, count(*) AS observations,
  (epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts))) / 3.6e9 AS span_hours
FROM timed WHERE journey IS NOT NULL GROUP BY journey"""

LINE_HOURLY_DELAY_SQL = "WITH " + _CALLS + """
SELECT dt, hr, line, count(*) AS calls_count, avg(delay_s) AS avg_delay_s, quantile_cont(delay_s, 0.95) AS p95_delay_s
FROM delays WHERE line IS NOT NULL AND line <> '' GROUP BY dt, hr, line"""

# Every key path of every decodable snapshot, walked with a recursive query.
SNAPSHOT_FIELD_PATHS_SQL = r"""
WITH RECURSIVE snaps AS (
  SELECT snapshot_id, payload FROM feed_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY received_ts) = 1
),
walk(snapshot_id, path, j, is_key) AS (
  SELECT snapshot_id, '', payload::JSON, false FROM snaps WHERE payload IS NOT NULL AND json_valid(payload)
  UNION ALL
  SELECT snapshot_id, c.p, c.v, c.key FROM (
    SELECT snapshot_id, unnest(CASE json_type(j)
      WHEN 'OBJECT' THEN list_transform(json_keys(j),
        lambda k: {'p': CASE WHEN path = '' THEN k ELSE path || '.' || k END,
                   'v': json_extract(j, '$."' || replace(k, '"', '\"') || '"'), 'key': true})
      WHEN 'ARRAY' THEN list_transform(CAST(j AS JSON[]), lambda e: {'p': path || '[]', 'v': e, 'key': false})
      ELSE [] END) AS c
    FROM walk
  )
)
SELECT path AS field_path, count(DISTINCT snapshot_id) AS docs_count FROM walk WHERE is_key GROUP BY path
"""

# Every field path (keys and list elements) with the JSON types seen there,
# merged the way Spark's JSON inference merges them.
SCHEMA_PROFILE_SQL = r"""
WITH RECURSIVE snaps AS (
  SELECT snapshot_id, payload FROM feed_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY received_ts) = 1
),
walk(snapshot_id, path, j, is_key) AS (
  SELECT snapshot_id, '', payload::JSON, false FROM snaps WHERE payload IS NOT NULL AND json_valid(payload)
  UNION ALL
  SELECT snapshot_id, c.p, c.v, c.key FROM (
    SELECT snapshot_id, unnest(CASE json_type(j)
      WHEN 'OBJECT' THEN list_transform(json_keys(j),
        lambda k: {'p': CASE WHEN path = '' THEN k ELSE path || '.' || k END,
                   'v': json_extract(j, '$."' || replace(k, '"', '\"') || '"'), 'key': true})
      WHEN 'ARRAY' THEN list_transform(CAST(j AS JSON[]), lambda e: {'p': path || '[]', 'v': e, 'key': false})
      ELSE [] END) AS c
    FROM walk
  )
),
typed AS (
  SELECT snapshot_id, path,
    CASE WHEN j IS NULL THEN 'null' ELSE json_type(j) END AS jt
  FROM walk WHERE path <> ''
),
named AS (
  SELECT snapshot_id, path,
    CASE jt WHEN 'NULL' THEN 'null' WHEN 'null' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'integer'
      WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number' WHEN 'VARCHAR' THEN 'string'
      WHEN 'ARRAY' THEN 'array' ELSE 'object' END AS t
  FROM typed
),
per_path AS (
  SELECT path, list_sort(list(DISTINCT t)) AS types, count(DISTINCT snapshot_id) AS docs_count FROM named GROUP BY path
),
merged AS (SELECT *, list_filter(types, lambda x: x <> 'null') AS non_null FROM per_path)
SELECT path AS field_path,
  CASE WHEN len(non_null) = 0 THEN 'null'
       WHEN len(non_null) = 1 THEN
         CASE non_null[1] WHEN 'integer' THEN 'bigint' WHEN 'number' THEN 'double'
                          WHEN 'object' THEN 'struct' ELSE non_null[1] END
       WHEN len(non_null) = 2 AND list_contains(non_null, 'integer') AND list_contains(non_null, 'number')
         THEN 'double'
       ELSE 'string' END AS inferred_type,
  array_to_string(types, ',') AS json_types,
  list_contains(types, 'null') AS nullable,
  docs_count
FROM merged"""

STOP_HOURLY_DELAY_SQL = "WITH " + _CALLS + """
SELECT dt, hr, stop, count(*) AS calls_count, avg(delay_s) AS avg_delay_s, quantile_cont(delay_s, 0.95) AS p95_delay_s
FROM delays WHERE stop IS NOT NULL GROUP BY dt, hr, stop"""
