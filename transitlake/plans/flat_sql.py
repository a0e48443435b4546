"""Reference SQL (DuckDB dialect) for the vehicle-record jobs, used to test them.

Each constant states a job's result over the stored tables registered as views
under their names. Timestamps are rendered in UTC explicitly.
"""

_FLAT = """
flat AS (
  SELECT record_path,
    nullif(regexp_extract(record_path, '/source=([^/]+)(/|$)', 1), '') AS source,
    nullif(regexp_extract(record_path, '/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 1), '') AS dt,
    lpad(nullif(regexp_extract(record_path, '/hr=([0-9]{1,2})(/|$)', 1), ''), 2, '0') AS hr,
    line_ref.value AS line,
    vehicle_mode AS modes,
    CASE WHEN json_valid(dated_vehicle_journey_ref)
              AND json_type(dated_vehicle_journey_ref) = 'OBJECT'
              AND json_extract_string(dated_vehicle_journey_ref, '$.value') IS NOT NULL
         THEN json_extract_string(dated_vehicle_journey_ref, '$.value')
         ELSE dated_vehicle_journey_ref END AS journey,
    recorded_at_time, destination_name, received_ts
  FROM vehicle_records
)"""

_HOURLY = _FLAT + """,
hourly AS (SELECT * FROM flat WHERE dt IS NOT NULL AND hr IS NOT NULL)"""

_MODE_ROWS = """,
mode_rows AS (
  SELECT dt, hr, line, coalesce(m, 'UNKNOWN') AS mode
  FROM (SELECT dt, hr, line, unnest(CASE WHEN len(modes) > 0 THEN modes ELSE [NULL::VARCHAR] END) AS m FROM {src})
)"""

READ_FLAT_RECORDS_SQL = "WITH " + _FLAT + """
SELECT record_path, dt, hr, line, modes, journey FROM flat"""

PARTITION_KEYS_SQL = "WITH " + _FLAT + """
SELECT DISTINCT record_path, source, dt, hr, dt IS NOT NULL AND hr IS NOT NULL AS complete FROM flat"""

EXPLODE_MODES_SQL = "WITH " + _FLAT + _MODE_ROWS.format(src="flat") + """
SELECT dt, hr, line, mode FROM mode_rows"""

EXPLODE_MODES_LITERAL_SQL = "WITH " + _FLAT + """
SELECT dt, hr, line, coalesce(m, 'UNKNOWN') AS mode
FROM (SELECT dt, hr, line, unnest(modes) AS m FROM flat WHERE len(modes) > 0)"""

FLAT_LINE_HOURLY_EVENTS_SQL = "WITH " + _HOURLY + """
SELECT dt, hr, line, count(*) AS events_count
FROM hourly WHERE line IS NOT NULL AND line <> '' GROUP BY dt, hr, line"""

FLAT_LINE_HOURLY_JOURNEYS_SQL = "WITH " + _HOURLY + """
SELECT dt, hr, line, count(DISTINCT journey) AS journeys_count
FROM hourly WHERE line IS NOT NULL AND line <> '' GROUP BY dt, hr, line"""

FLAT_MODE_HOURLY_EVENTS_SQL = "WITH " + _HOURLY + _MODE_ROWS.format(src="hourly") + """
SELECT dt, hr, mode, count(*) AS events_count FROM mode_rows GROUP BY dt, hr, mode"""

FLAT_TOP_LINES_PER_HOUR_SQL = "WITH " + _HOURLY + """,
counts AS (
  SELECT dt, hr, line, count(*) AS events_count
  FROM hourly WHERE line IS NOT NULL AND line <> '' GROUP BY dt, hr, line
)
SELECT dt, hr, line, events_count FROM counts
QUALIFY row_number() OVER (PARTITION BY dt, hr ORDER BY events_count DESC, line) <= 10"""

COMPLETENESS_COUNTS_SQL = """
SELECT count(*) AS rows_total, count(line_ref.value) AS line_present,
       count(vehicle_mode) AS modes_present, count(dated_vehicle_journey_ref) AS journey_present
FROM vehicle_records"""

HOURLY_ACTIVITY_SQL = "WITH " + _HOURLY + _MODE_ROWS.format(src="hourly") + """
SELECT 'line' AS kind, dt, hr, line AS dimension, count(*) AS events_count
FROM hourly WHERE line IS NOT NULL AND line <> '' GROUP BY dt, hr, line
UNION ALL
SELECT 'mode' AS kind, dt, hr, mode AS dimension, count(*) AS events_count FROM mode_rows GROUP BY dt, hr, mode"""

MATERIALIZE_FLAT_RECORDS_SQL = "WITH " + _HOURLY + """
SELECT dt, hr, source, line, modes, journey,
  CASE WHEN regexp_matches(trim(recorded_at_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(trim(recorded_at_time) AS TIMESTAMPTZ) END AS recorded_at,
  destination_name, received_ts
FROM hourly"""

STALE_VEHICLE_RECORDS_SQL = "WITH " + _FLAT + """,
timed AS (
  SELECT record_path, dt, hr, line, journey,
    CASE WHEN regexp_matches(trim(recorded_at_time), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(trim(recorded_at_time) AS TIMESTAMPTZ) END AS recorded_at,
    (try_strptime(nullif(regexp_extract(record_path, '([0-9]{8}T[0-9]{6}Z)\\.json$', 1), ''), '%Y%m%dT%H%M%SZ')
       AT TIME ZONE 'UTC') AS file_ts
  FROM flat
)
SELECT *, (epoch_us(file_ts) - epoch_us(recorded_at)) / 1e6 AS stale_s
FROM timed WHERE (epoch_us(file_ts) - epoch_us(recorded_at)) / 1e6 > 3600"""
