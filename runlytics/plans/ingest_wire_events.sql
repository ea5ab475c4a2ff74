-- JSON-object intake bodies as typed rows: short names renamed by type, numbers truncated where integral.
WITH o AS (
  SELECT received_at, body FROM wire_events
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), v AS (
  SELECT received_at, body, json_extract_string(body, '$.stream_type') AS st,
         json_extract_string(body, '$.session_id') AS session_id,
         json_extract_string(body, '$.ingestion_timestamp') AS ingestion_timestamp,
         json_extract_string(body, '$.time') AS s_time, json_extract_string(body, '$.timestamp') AS l_time,
         json_extract_string(body, '$.lat') AS s_lat, json_extract_string(body, '$.latitude') AS l_lat,
         json_extract_string(body, '$.lon') AS s_lon, json_extract_string(body, '$.longitude') AS l_lon,
         json_extract_string(body, '$.ele') AS s_ele, json_extract_string(body, '$.elevation') AS l_ele,
         json_extract_string(body, '$.hr') AS s_hr, json_extract_string(body, '$.heart_rate') AS l_hr,
         json_extract_string(body, '$.cad') AS s_cad, json_extract_string(body, '$.cadence') AS l_cad,
         json_extract_string(body, '$.dist') AS s_dist, json_extract_string(body, '$.distance') AS l_dist,
         json_extract_string(body, '$.temp') AS s_temp, json_extract_string(body, '$.temperature') AS l_temp,
         json_extract_string(body, '$.hum') AS s_hum, json_extract_string(body, '$.humidity') AS l_hum,
         json_extract_string(body, '$.aqi') AS aqi
  FROM o
)
SELECT received_at AT TIME ZONE 'UTC' AS received_at,
       CASE st WHEN 'weather' THEN 'weatherdata' WHEN 'airquality' THEN 'airquality' ELSE 'running-live-data' END AS topic,
       st AS stream_type, session_id,
       CASE WHEN st IN ('strava', 'weather') AND json_exists(body, '$.time') THEN s_time ELSE l_time END AS timestamp,
       CASE WHEN st IN ('strava', 'weather') THEN NULL ELSE s_time END AS time,
       ingestion_timestamp,
       try_cast(CASE WHEN st = 'strava' AND json_exists(body, '$.lat') THEN s_lat ELSE l_lat END AS DOUBLE) AS latitude,
       try_cast(CASE WHEN st = 'strava' AND json_exists(body, '$.lon') THEN s_lon ELSE l_lon END AS DOUBLE) AS longitude,
       try_cast(CASE WHEN st = 'strava' AND json_exists(body, '$.ele') THEN s_ele ELSE l_ele END AS DOUBLE) AS elevation,
       try_cast(trunc(try_cast(CASE WHEN st = 'strava' AND json_exists(body, '$.hr') THEN s_hr ELSE l_hr END AS DOUBLE)) AS INTEGER) AS heart_rate,
       try_cast(trunc(try_cast(CASE WHEN st = 'strava' AND json_exists(body, '$.cad') THEN s_cad ELSE l_cad END AS DOUBLE)) AS INTEGER) AS cadence,
       try_cast(CASE WHEN st = 'strava' AND json_exists(body, '$.dist') THEN s_dist ELSE l_dist END AS DOUBLE) AS distance,
       try_cast(CASE WHEN st = 'weather' AND json_exists(body, '$.temp') THEN s_temp ELSE l_temp END AS DOUBLE) AS temperature,
       try_cast(CASE WHEN st = 'weather' AND json_exists(body, '$.hum') THEN s_hum ELSE l_hum END AS DOUBLE) AS humidity,
       try_cast(trunc(try_cast(aqi AS DOUBLE)) AS INTEGER) AS aqi
FROM v
