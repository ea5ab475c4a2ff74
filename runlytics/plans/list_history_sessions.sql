-- First 1000 distinct sessions, in code-point order, with a summary in [2026-01-02, 2026-02-01) UTC.
WITH p AS (
  SELECT session_id,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM track_points WHERE session_id IS NOT NULL
), s AS (
  SELECT session_id, max(ts) AS last_ts FROM p GROUP BY session_id
)
SELECT session_id FROM s
WHERE last_ts >= TIMESTAMP '2026-01-02 00:00:00' AND last_ts < TIMESTAMP '2026-02-01 00:00:00'
ORDER BY session_id COLLATE "C" LIMIT 1000
