WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT model, CAST(COUNT(*) AS BIGINT) AS requests,
       COUNT(*) * CAST(100 AS DOUBLE) / (SELECT COUNT(*) FROM r) AS pct
FROM r GROUP BY model
ORDER BY requests DESC, model
