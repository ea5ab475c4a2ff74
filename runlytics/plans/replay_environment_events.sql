-- One environment reading per session at its first point and at the first point of each new UTC hour.
WITH p AS (
  SELECT session_id, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM track_points
), o AS (
  SELECT session_id, ts, lag(ts) OVER (PARTITION BY session_id ORDER BY ts) AS prev
  FROM p WHERE session_id IS NOT NULL AND ts IS NOT NULL
), e AS (
  SELECT DISTINCT session_id, ts AS event_time FROM o
  WHERE prev IS NULL OR date_trunc('hour', prev) <> date_trunc('hour', ts)
), w AS (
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
)
SELECT e.session_id, e.event_time, coalesce(w.temperature, 20.0) AS temperature,
       coalesce(w.humidity, 50.0) AS humidity, coalesce(a.aqi, 50.0) AS aqi
FROM e
LEFT JOIN w ON w.session_id = e.session_id AND w.date = strftime(e.event_time, '%Y-%m-%d') AND w.hour = hour(e.event_time)
LEFT JOIN a ON a.session_id = e.session_id AND a.date = strftime(e.event_time, '%Y-%m-%d') AND a.hour = hour(e.event_time)
