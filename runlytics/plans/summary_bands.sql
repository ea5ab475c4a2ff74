-- Heart-rate and cadence colour of each session summary.
WITH s AS (
  SELECT session_id, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence
  FROM track_points WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT session_id, avg_hr, avg_cadence,
       CASE WHEN avg_hr IS NULL THEN NULL WHEN avg_hr >= 165 THEN 'red' WHEN avg_hr >= 140 THEN 'yellow' ELSE 'green' END AS hr_band,
       CASE WHEN avg_cadence IS NULL THEN NULL WHEN avg_cadence >= 165 THEN 'green' WHEN avg_cadence >= 150 THEN 'yellow' ELSE 'red' END AS cadence_band
FROM s
