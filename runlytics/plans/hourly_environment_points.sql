-- Clean points with the hourly payload values of their session, UTC date and hour.
WITH w AS (
  SELECT session_id, date, h - 1 AS hour, max(hourly.temperature_2m[h]) AS temperature,
         max(hourly.relative_humidity_2m[h]) AS humidity
  FROM weather_days,
       generate_series(1, least(24, greatest(coalesce(len(hourly.temperature_2m), 0),
                                             coalesce(len(hourly.relative_humidity_2m), 0)))) AS g(h)
  GROUP BY ALL
), a AS (
  SELECT session_id, date, h - 1 AS hour, max(hourly.european_aqi[h]) AS aqi
  FROM air_days, generate_series(1, least(24, coalesce(len(hourly.european_aqi), 0))) AS g(h)
  GROUP BY ALL
), c AS (
  SELECT latitude, longitude, coalesce(elevation, 0.0) AS elevation, timestamp, session_id, ingestion_timestamp,
         heart_rate, coalesce(cadence, 0) AS cadence, coalesce(distance, 0.0) AS distance,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS pts
  FROM track_points
  WHERE heart_rate IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL
)
SELECT c.latitude, c.longitude, c.elevation, c.timestamp, c.session_id, c.ingestion_timestamp, c.heart_rate,
       c.cadence, c.distance, coalesce(w.temperature, 20.0) AS temperature, coalesce(w.humidity, 50.0) AS humidity,
       coalesce(trunc(a.aqi)::INTEGER, 50) AS aqi
FROM c
LEFT JOIN w ON w.session_id = c.session_id AND w.date = strftime(c.pts, '%Y-%m-%d') AND w.hour = hour(c.pts)
LEFT JOIN a ON a.session_id = c.session_id AND a.date = strftime(c.pts, '%Y-%m-%d') AND a.hour = hour(c.pts)
