-- One row per element of time.data of each payload with time and latlng present.
WITH s AS (
  SELECT id, CASE WHEN regexp_full_match(min(start_date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                  THEN try_cast(min(start_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS start_ts
  FROM activities GROUP BY id
), e AS (
  SELECT a.activity_id, g.i - 1 AS seq, a.time.data[g.i] AS elapsed_s, a.latlng.data[g.i] AS pair,
         a.altitude.data[g.i] AS elevation, a.heartrate.data[g.i] AS heart_rate, a.cadence.data[g.i] AS cadence,
         a.distance.data[g.i] AS distance
  FROM activity_streams a, generate_series(1, len(a.time.data)) AS g(i)
  WHERE a.time.data IS NOT NULL AND a.latlng.data IS NOT NULL
)
SELECT e.activity_id, e.seq::INTEGER AS seq, e.elapsed_s, s.start_ts + to_seconds(e.elapsed_s) AS point_time,
       CASE WHEN pair IS NULL THEN NULL WHEN len(pair) = 2 THEN pair[1] ELSE 0.0 END AS latitude,
       CASE WHEN pair IS NULL THEN NULL WHEN len(pair) = 2 THEN pair[2] ELSE 0.0 END AS longitude,
       elevation, heart_rate, cadence, distance
FROM e LEFT JOIN s ON s.id = e.activity_id
