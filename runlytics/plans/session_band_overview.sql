-- Sliding minutes per efficiency band and session.
WITH p AS (
  SELECT session_id, heart_rate, cadence,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN epoch_us(try_cast(timestamp AS TIMESTAMPTZ)) END AS us
  FROM track_points
), w AS (
  SELECT session_id, heart_rate, cadence, (floor(us / 30000000)::BIGINT - k) * 30000000 AS start_us
  FROM p CROSS JOIN (VALUES (0), (1)) AS o(k)
  WHERE us IS NOT NULL AND session_id IS NOT NULL
), g AS (
  SELECT session_id, start_us, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence
  FROM w GROUP BY session_id, start_us
), e AS (
  SELECT session_id, CASE WHEN avg_hr = 0 THEN 0.0 ELSE avg_cadence / avg_hr END AS f FROM g
)
SELECT session_id, count(*) AS windows,
       count(*) FILTER (WHERE f < 0.8) AS red,
       count(*) FILTER (WHERE f >= 0.8 AND f < 1.2) AS amber,
       count(*) FILTER (WHERE f >= 1.2) AS green,
       count(*) FILTER (WHERE f IS NULL) AS no_band
FROM e GROUP BY session_id
