-- Latest usable weather and air reading per session; ties go to the greatest values.
WITH w AS (
  SELECT session_id, temperature, humidity,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM weather_events WHERE session_id IS NOT NULL
), a AS (
  SELECT session_id, aqi,
         CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ts
  FROM air_events WHERE session_id IS NOT NULL
), lw AS (
  SELECT session_id, max(CASE WHEN ts IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
                              THEN {'ts': ts, 't': temperature, 'h': humidity} END) AS w
  FROM w GROUP BY session_id
), la AS (
  SELECT session_id, max(CASE WHEN ts IS NOT NULL AND aqi IS NOT NULL THEN {'ts': ts, 'q': aqi} END) AS a
  FROM a GROUP BY session_id
)
SELECT session_id, lw.w.t AS temperature, lw.w.h AS humidity, lw.w.ts AS weather_time,
       trunc(la.a.q)::INTEGER AS aqi, la.a.ts AS air_time
FROM lw FULL OUTER JOIN la USING (session_id)
