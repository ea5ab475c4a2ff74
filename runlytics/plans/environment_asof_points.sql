-- Clean points with the last weather and air reading of their session at or before their time.
WITH w AS (
  SELECT session_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(timestamp AS TIMESTAMPTZ) END AS ts, temperature, humidity
  FROM weather_events
), wr AS (
  SELECT session_id, ts, max({'t': temperature, 'h': humidity}) AS v FROM w
  WHERE session_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
  GROUP BY session_id, ts
), a AS (
  SELECT session_id, CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(time AS TIMESTAMPTZ) END AS ts, aqi
  FROM air_events
), ar AS (
  SELECT session_id, ts, max(aqi) AS q FROM a
  WHERE session_id IS NOT NULL AND ts IS NOT NULL AND aqi IS NOT NULL GROUP BY session_id, ts
), c AS (
  SELECT latitude, longitude, coalesce(elevation, 0.0) AS elevation, timestamp, session_id, ingestion_timestamp,
         heart_rate, coalesce(cadence, 0) AS cadence, coalesce(distance, 0.0) AS distance,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(timestamp AS TIMESTAMPTZ) END AS pts
  FROM track_points
  WHERE heart_rate IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL
), cw AS (
  SELECT c.*, wr.v AS wv FROM c ASOF LEFT JOIN wr ON c.session_id = wr.session_id AND c.pts >= wr.ts
), cwa AS (
  SELECT cw.*, ar.q AS aq FROM cw ASOF LEFT JOIN ar ON cw.session_id = ar.session_id AND cw.pts >= ar.ts
)
SELECT latitude, longitude, elevation, timestamp, session_id, ingestion_timestamp, heart_rate, cadence, distance,
       coalesce(wv.t, 20.0) AS temperature, coalesce(wv.h, 50.0) AS humidity,
       coalesce(trunc(aq)::INTEGER, 50) AS aqi
FROM cwa
