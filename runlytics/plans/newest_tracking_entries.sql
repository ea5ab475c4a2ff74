-- The five newest clean points per session by arrival, newest first.
WITH c AS (
  SELECT session_id, latitude, longitude, coalesce(distance, 0.0) AS dist, timestamp,
         CASE WHEN regexp_full_match(ingestion_timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
              THEN try_cast(ingestion_timestamp AS TIMESTAMPTZ) END AS arrival
  FROM track_points
  WHERE heart_rate IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp IS NOT NULL
    AND session_id IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY session_id
            ORDER BY arrival DESC NULLS LAST, timestamp DESC, latitude DESC, longitude DESC, dist DESC) AS rn
  FROM c
)
SELECT session_id, rn::INTEGER AS rank, latitude, longitude, dist, timestamp FROM r WHERE rn <= 5
