-- Mean of session means per epoch-aligned 30-day bucket over [2026-01-02, 2026-02-01) UTC.
WITH p AS (
  SELECT session_id, heart_rate, cadence,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN epoch_us(try_cast(timestamp AS TIMESTAMPTZ)) END AS us
  FROM track_points WHERE session_id IS NOT NULL
), s AS (
  SELECT session_id, avg(heart_rate) AS avg_hr, avg(cadence) AS avg_cadence, max(us) AS last_us
  FROM p GROUP BY session_id
), r AS (
  SELECT * FROM s
  WHERE last_us >= epoch_us(TIMESTAMPTZ '2026-01-02 00:00:00+00') AND last_us < epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00')
), b AS (
  SELECT range * 2592000 AS bucket_s
  FROM range(epoch(TIMESTAMPTZ '2026-01-02 00:00:00+00')::BIGINT // 2592000,
             (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - 1) // 2592000000000 + 1)
), g AS (
  SELECT (last_us // 2592000000000) * 2592000 AS bucket_s, avg(avg_hr) AS avg_hr, avg(avg_cadence) AS avg_cadence
  FROM r GROUP BY 1
)
SELECT make_timestamp(b.bucket_s * 1000000) AS bucket_start, g.avg_hr, g.avg_cadence
FROM b LEFT JOIN g USING (bucket_s)
