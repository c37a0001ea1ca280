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
first_rows AS (SELECT session_id, turns, source FROM ranked WHERE rn = 1),
costs AS (SELECT session_id, CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS total_cost FROM r GROUP BY session_id)
SELECT c.session_id, c.total_cost, f.turns, f.source
FROM costs c JOIN first_rows f ON c.session_id = f.session_id
