-- Ticks with more than 8 points of heart rate 146 or more in the 15 seconds before, per session.
WITH f AS (
  SELECT session_id,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN epoch_us(try_cast(timestamp AS TIMESTAMPTZ)) END AS us
  FROM track_points
  WHERE heart_rate IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL
    AND heart_rate - 130 > 15 AND session_id IS NOT NULL
), t AS (
  SELECT session_id, us, (us // 10000000 + k) * 10000000 AS tick_us
  FROM f CROSS JOIN (VALUES (1), (2)) AS o(k) WHERE us IS NOT NULL
)
SELECT session_id, make_timestamp(tick_us) AS tick, count(*) AS flagged_count
FROM t WHERE us >= tick_us - 15000000
GROUP BY session_id, tick_us HAVING count(*) > 8
