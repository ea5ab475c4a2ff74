-- Cadence per heartbeat in the first and second half of each session's time, and its fall in percent.
WITH p AS (
  SELECT session_id, heart_rate, cadence,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN epoch_us(try_cast(timestamp AS TIMESTAMPTZ)) END AS t
  FROM track_points WHERE session_id IS NOT NULL
), b AS (
  SELECT *, min(t) OVER (PARTITION BY session_id) AS t0, max(t) OVER (PARTITION BY session_id) AS t1
  FROM p WHERE t IS NOT NULL
), h AS (
  SELECT session_id, (max(t1) - min(t0)) / 1e6 AS duration_s,
         avg(heart_rate) FILTER (t - t0 < t1 - t) AS h1, avg(cadence) FILTER (t - t0 < t1 - t) AS c1,
         avg(heart_rate) FILTER (t - t0 >= t1 - t) AS h2, avg(cadence) FILTER (t - t0 >= t1 - t) AS c2
  FROM b GROUP BY session_id
), e AS (
  SELECT session_id, duration_s,
         CASE WHEN c1 IS NULL OR h1 IS NULL THEN NULL WHEN h1 = 0 THEN 0.0 ELSE c1 / h1 END AS first_efficiency,
         CASE WHEN c2 IS NULL OR h2 IS NULL THEN NULL WHEN h2 = 0 THEN 0.0 ELSE c2 / h2 END AS second_efficiency
  FROM h
)
SELECT *, CASE WHEN first_efficiency <> 0
               THEN (first_efficiency - second_efficiency) / first_efficiency * 100 END AS drift_pct
FROM e
