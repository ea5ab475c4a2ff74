-- Points, weather and air rows in one tagged channel.
SELECT 'strava' AS stream_type, session_id, timestamp AS time, latitude, longitude, elevation, heart_rate, cadence,
       distance, ingestion_timestamp, NULL::DOUBLE AS temperature, NULL::DOUBLE AS humidity, NULL::DOUBLE AS aqi
FROM track_points
UNION ALL
SELECT stream_type, session_id, timestamp, NULL, NULL, NULL, NULL, NULL, NULL, NULL, temperature, humidity, NULL
FROM weather_events
UNION ALL
SELECT stream_type, session_id, time, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, aqi
FROM air_events
