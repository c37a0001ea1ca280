WITH requests AS (
  SELECT session_id, start_time, request_id, model, "user" FROM usage_requests
  UNION ALL
  SELECT session_id, start_time, request_id, model, "user" FROM recent_requests
),
ordered AS (
  SELECT "user", model, LAG(model) OVER w AS before, ROW_NUMBER() OVER w AS place
  FROM requests WHERE session_id <> '' AND start_time IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY start_time, request_id, model, "user")
)
SELECT "user", CAST(COUNT(*) AS BIGINT) AS follow_ups,
       CAST(COUNT(*) FILTER (model IS DISTINCT FROM before) AS BIGINT) AS switches,
       CAST(COUNT(*) FILTER (model IS DISTINCT FROM before) AS DOUBLE) * 100 / COUNT(*) AS switch_pct
FROM ordered WHERE place > 1 GROUP BY "user"
