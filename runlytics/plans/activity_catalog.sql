-- Each athlete's 50 newest activities (by parsed start date, then id), numbered from 1.
WITH r AS (
  SELECT id, max(athlete_id) AS athlete_id, min(start_date) AS start_date, max(name) AS name,
         max(distance) AS distance
  FROM activities GROUP BY id
), p AS (
  SELECT *, CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
                 THEN try_cast(start_date AS TIMESTAMPTZ) END AS start_ts
  FROM r
), k AS (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY start_ts DESC NULLS LAST, id DESC) AS rank FROM p
)
SELECT athlete_id, rank::INTEGER AS rank, id, name, round(distance / 1000.0, 2) AS km, start_date
FROM k WHERE rank <= 50
