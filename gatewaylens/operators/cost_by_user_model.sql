WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT "user", model, CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS cost_usd, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COALESCE(SUM(total_tokens), 0) AS BIGINT) AS total_tokens
FROM r GROUP BY 1, 2 ORDER BY cost_usd DESC, "user", model
