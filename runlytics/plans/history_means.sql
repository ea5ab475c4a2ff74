-- Mean of the non-empty bucket means over [2026-01-02, 2026-02-01) UTC, rounded and coloured.
WITH p AS (
  SELECT session_id, heart_rate, cadence,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN epoch_us(try_cast(timestamp AS TIMESTAMPTZ)) END AS us
  FROM track_points WHERE session_id IS NOT NULL
), s AS (
  SELECT session_id, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence, max(us) AS last_us
  FROM p GROUP BY session_id
), g AS (
  SELECT last_us // 2592000000000 AS bucket, avg(avg_hr) AS avg_hr, avg(avg_cadence) AS avg_cadence
  FROM s
  WHERE last_us >= epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') AND last_us < epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00')
  GROUP BY 1
), m AS (
  SELECT avg(avg_hr) AS hr, avg(avg_cadence) AS cad FROM g
)
SELECT round(hr, 0) AS avg_hr, round(cad, 1) AS avg_cadence,
       CASE WHEN hr IS NULL THEN NULL WHEN hr >= 165 THEN 'red' WHEN hr >= 140 THEN 'yellow' ELSE 'green' END AS hr_band,
       CASE WHEN cad IS NULL THEN NULL WHEN cad >= 165 THEN 'green' WHEN cad >= 150 THEN 'yellow' ELSE 'red' END AS cadence_band
FROM m
