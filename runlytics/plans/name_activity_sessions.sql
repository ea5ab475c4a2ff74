-- Session names corsa_<place>_<n>, n counting per place by start time (null last) then activity id.
WITH s AS (
  SELECT id, CASE WHEN regexp_full_match(min(start_date), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                  THEN try_cast(min(start_date) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS start_ts
  FROM activities GROUP BY id
), f AS (
  SELECT activity_id,
         CASE WHEN latlng.data[1] IS NULL THEN NULL WHEN len(latlng.data[1]) = 2 THEN latlng.data[1][1] ELSE 0.0 END AS latitude,
         CASE WHEN latlng.data[1] IS NULL THEN NULL WHEN len(latlng.data[1]) = 2 THEN latlng.data[1][2] ELSE 0.0 END AS longitude,
         time.data[1] AS t0
  FROM activity_streams
  WHERE time.data IS NOT NULL AND latlng.data IS NOT NULL AND len(time.data) > 0
), st AS (
  SELECT activity_id, min({'k0': latitude IS NULL, 'lat': latitude, 'k1': longitude IS NULL, 'lon': longitude, 't0': t0}) AS m
  FROM f GROUP BY activity_id
), d AS (
  SELECT st.activity_id, p.name,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin(radians(p.latitude - st.m.lat) / 2), 2)
           + cos(radians(st.m.lat)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - st.m.lon) / 2), 2)))) AS km
  FROM st CROSS JOIN places p
), b AS (
  SELECT activity_id, min(CASE WHEN km <= 100.0 THEN {'km': km, 'name': name} END) AS m FROM d GROUP BY activity_id
), pl AS (
  SELECT st.activity_id, coalesce(b.m.name, 'sconosciuta_strava') AS place, s.start_ts + to_seconds(st.m.t0) AS start_time
  FROM st LEFT JOIN b USING (activity_id) LEFT JOIN s ON s.id = st.activity_id
), n AS (
  SELECT activity_id, place, row_number() OVER (PARTITION BY place ORDER BY start_time NULLS LAST, activity_id) AS n FROM pl
)
SELECT activity_id, place, n, 'corsa_' || place || '_' || n AS session_id FROM n
