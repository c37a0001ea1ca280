WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY session_id
    ORDER BY ingest_date, start_time NULLS LAST, request_id, turns, source) AS rn
  FROM r
),
first_rows AS (SELECT session_id, turns, source FROM ranked WHERE rn = 1)
SELECT AVG(turns) AS avg_turns FROM first_rows
