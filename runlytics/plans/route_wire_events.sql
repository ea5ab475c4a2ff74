-- Topic of every intake body by its exact type tag; non-objects go to the point topic.
SELECT received_at AT TIME ZONE 'UTC' AS received_at, body,
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
            THEN CASE json_extract_string(body, '$.stream_type')
                   WHEN 'weather' THEN 'weatherdata' WHEN 'airquality' THEN 'airquality'
                   ELSE 'running-live-data' END
            ELSE 'running-live-data' END AS topic
FROM wire_events
