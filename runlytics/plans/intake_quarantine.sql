-- Intake bodies that are not valid JSON objects, with their arrival time.
SELECT received_at AT TIME ZONE 'UTC' AS received_at, body FROM wire_events
WHERE NOT (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
