-- Session summaries of the point-topic rows decoded from JSON-object intake bodies.
WITH o AS (
  SELECT body FROM wire_events
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), v AS (
  SELECT body, json_extract_string(body, '$.stream_type') AS st,
         json_extract_string(body, '$.session_id') AS session_id,
         json_extract_string(body, '$.time') AS s_time, json_extract_string(body, '$.timestamp') AS l_time,
         json_extract_string(body, '$.hr') AS s_hr, json_extract_string(body, '$.heart_rate') AS l_hr,
         json_extract_string(body, '$.cad') AS s_cad, json_extract_string(body, '$.cadence') AS l_cad
  FROM o
), p AS (
  SELECT session_id,
         try_cast(trunc(try_cast(CASE WHEN st = 'strava' AND json_exists(body, '$.hr') THEN s_hr ELSE l_hr END AS DOUBLE)) AS INTEGER) AS heart_rate,
         try_cast(trunc(try_cast(CASE WHEN st = 'strava' AND json_exists(body, '$.cad') THEN s_cad ELSE l_cad END AS DOUBLE)) AS INTEGER) AS cadence,
         CASE WHEN st = 'strava' AND json_exists(body, '$.time') THEN s_time ELSE l_time END AS t
  FROM v WHERE st IS DISTINCT FROM 'weather' AND st IS DISTINCT FROM 'airquality'
), q AS (
  SELECT session_id, heart_rate, cadence,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(t AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM p WHERE session_id IS NOT NULL
)
SELECT session_id, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence, count(*) AS points_count,
       strftime(max(ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp,
       'session_summary' AS event_type, 'running' AS session_status,
       'session_summary_' || session_id AS document_id
FROM q GROUP BY session_id
