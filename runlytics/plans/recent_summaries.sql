-- Summaries whose latest event time lies in [2026-01-02, 2026-02-01) UTC.
WITH p AS (
  SELECT session_id, heart_rate, cadence,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM track_points WHERE session_id IS NOT NULL
), s AS (
  SELECT session_id, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence, count(*) AS points_count,
         max(ts) AS last_ts
  FROM p GROUP BY session_id
)
SELECT session_id, avg_hr, avg_cadence, points_count,
       strftime(last_ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp,
       'session_summary' AS event_type, 'running' AS session_status,
       'session_summary_' || session_id AS document_id
FROM s WHERE last_ts >= TIMESTAMP '2026-01-02 00:00:00' AND last_ts < TIMESTAMP '2026-02-01 00:00:00'
