WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
agg AS (
  SELECT model, date, CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS cost_usd,
         CAST(COALESCE(SUM(total_tokens), 0) AS BIGINT) AS total_tokens
  FROM r WHERE date IS NOT NULL GROUP BY model, date
)
SELECT model, date, cost_usd, total_tokens,
       CASE WHEN total_tokens > 0 THEN cost_usd * CAST(1000 AS DOUBLE) / total_tokens END AS cost_per_1k_tokens
FROM agg ORDER BY model, date
