WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT date_trunc('hour', start_time) AS hour, source, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS cost_usd, CAST(COALESCE(SUM(total_tokens), 0) AS BIGINT) AS total_tokens
FROM r WHERE start_time IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
