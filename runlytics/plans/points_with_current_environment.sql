-- Clean points with their session's latest usable readings, or the defaults.
WITH w AS (
  SELECT session_id, temperature, humidity,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(timestamp AS TIMESTAMPTZ) END AS ts
  FROM weather_events WHERE session_id IS NOT NULL
), a AS (
  SELECT session_id, aqi,
         CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(time AS TIMESTAMPTZ) END AS ts
  FROM air_events WHERE session_id IS NOT NULL
), lw AS (
  SELECT session_id, max({'ts': ts, 't': temperature, 'h': humidity}) AS w
  FROM w WHERE ts IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY session_id
), la AS (
  SELECT session_id, max({'ts': ts, 'q': aqi}) AS a
  FROM a WHERE ts IS NOT NULL AND aqi IS NOT NULL GROUP BY session_id
), c AS (
  SELECT latitude, longitude, coalesce(elevation, 0.0) AS elevation, timestamp, session_id, ingestion_timestamp,
         heart_rate, coalesce(cadence, 0) AS cadence, coalesce(distance, 0.0) AS distance
  FROM track_points
  WHERE heart_rate IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL
)
SELECT c.*, coalesce(lw.w.t, 20.0) AS temperature, coalesce(lw.w.h, 50.0) AS humidity,
       coalesce(trunc(la.a.q)::INTEGER, 50) AS aqi
FROM c LEFT JOIN lw USING (session_id) LEFT JOIN la USING (session_id)
