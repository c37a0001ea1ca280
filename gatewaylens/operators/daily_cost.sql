WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT date, CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS cost_usd
FROM r WHERE date IS NOT NULL
GROUP BY date ORDER BY date
