-- Hourly payload values per session, UTC date and hour (largest non-null value across repeats).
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
)
SELECT session_id, strptime(date, '%Y-%m-%d')::DATE AS date, hour::INTEGER AS hour,
       strptime(date, '%Y-%m-%d') + to_hours(hour::BIGINT) AS hour_start, temperature, humidity, aqi
FROM w FULL OUTER JOIN a USING (session_id, date, hour)
