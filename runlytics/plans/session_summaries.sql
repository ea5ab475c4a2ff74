-- Per non-null session over all of its raw points: means, count and latest event time as text.
WITH p AS (
  SELECT session_id, heart_rate, cadence,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM track_points WHERE session_id IS NOT NULL
)
SELECT session_id, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence, count(*) AS points_count,
       strftime(max(ts), '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp,
       'session_summary' AS event_type, 'running' AS session_status,
       'session_summary_' || session_id AS document_id
FROM p GROUP BY session_id
