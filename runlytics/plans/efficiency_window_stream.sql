-- Newest revision of every session window kept by the streaming efficiency query (equals the batch windows).
WITH p AS (
  SELECT session_id, heart_rate, cadence,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN epoch_us(try_cast(timestamp AS TIMESTAMPTZ)) END AS us
  FROM track_points
), w AS (
  SELECT session_id, heart_rate, cadence, (floor(us / 30000000)::BIGINT - k) * 30000000 AS start_us
  FROM p CROSS JOIN (VALUES (0), (1)) AS o(k)
  WHERE us IS NOT NULL
), g AS (
  SELECT session_id, start_us, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence,
         stddev_samp(heart_rate) AS hr_stddev
  FROM w GROUP BY session_id, start_us
), e AS (
  SELECT *, CASE WHEN avg_hr = 0 THEN 0.0 ELSE avg_cadence / avg_hr END AS efficiency_factor FROM g
)
SELECT session_id, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       avg_hr, avg_cadence, hr_stddev, efficiency_factor
FROM e
