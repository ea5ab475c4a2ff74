-- Scoreable points with missing optional measures set to zero.
SELECT latitude, longitude, coalesce(elevation, 0.0) AS elevation, timestamp, session_id, ingestion_timestamp,
       heart_rate, coalesce(cadence, 0) AS cadence, coalesce(distance, 0.0) AS distance
FROM track_points
WHERE heart_rate IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL
