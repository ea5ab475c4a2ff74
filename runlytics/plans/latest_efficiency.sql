-- Latest window with a non-null efficiency factor per session.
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
  SELECT session_id, start_us, CASE WHEN avg_hr = 0 THEN 0.0 ELSE avg_cadence / avg_hr END AS f FROM g
), l AS (
  SELECT session_id, max(start_us) AS start_us FROM e WHERE f IS NOT NULL GROUP BY session_id
)
SELECT e.session_id, make_timestamp(e.start_us) AS window_start, e.f AS efficiency_factor,
       CASE WHEN e.f >= 1.2 THEN 'green' WHEN e.f >= 0.8 THEN 'amber' ELSE 'red' END AS band
FROM e JOIN l USING (session_id, start_us)
