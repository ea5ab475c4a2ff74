-- Nearest place within 100 km (haversine, radius 6371.0088 km) of each activity start.
WITH f AS (
  SELECT activity_id,
         CASE WHEN latlng.data[1] IS NULL THEN NULL WHEN len(latlng.data[1]) = 2 THEN latlng.data[1][1] ELSE 0.0 END AS latitude,
         CASE WHEN latlng.data[1] IS NULL THEN NULL WHEN len(latlng.data[1]) = 2 THEN latlng.data[1][2] ELSE 0.0 END AS longitude
  FROM activity_streams
  WHERE time.data IS NOT NULL AND latlng.data IS NOT NULL AND len(time.data) > 0
), st AS (
  SELECT activity_id, min({'k0': latitude IS NULL, 'lat': latitude, 'k1': longitude IS NULL, 'lon': longitude}) AS m
  FROM f GROUP BY activity_id
), d AS (
  SELECT st.activity_id, p.name,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin(radians(p.latitude - st.m.lat) / 2), 2)
           + cos(radians(st.m.lat)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - st.m.lon) / 2), 2)))) AS km
  FROM st CROSS JOIN places p
), b AS (
  SELECT activity_id, min(CASE WHEN km <= 100.0 THEN {'km': km, 'name': name} END) AS m FROM d GROUP BY activity_id
)
SELECT st.activity_id, coalesce(b.m.name, 'sconosciuta_strava') AS place, b.m.km AS distance_km
FROM st LEFT JOIN b USING (activity_id)
