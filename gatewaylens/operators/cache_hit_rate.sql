WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT COUNT(*) FILTER (WHERE cache_hit) * CAST(100 AS DOUBLE) / NULLIF(COUNT(*), 0) AS cache_hit_pct FROM r
