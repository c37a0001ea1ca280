WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT COALESCE(COALESCE(CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE), 0.0) / NULLIF(COUNT(DISTINCT session_id), 0), 0.0) AS avg_session_cost FROM r
