WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT model, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(*) FILTER (WHERE cache_hit) AS BIGINT) AS cache_hits,
       COUNT(*) FILTER (WHERE cache_hit) * CAST(100 AS DOUBLE) / COUNT(*) AS hit_pct,
       COALESCE(CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) FILTER (WHERE cache_hit) AS DOUBLE), 0.0) AS cached_cost_usd,
       COALESCE(CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) FILTER (WHERE NOT cache_hit) AS DOUBLE), 0.0) AS uncached_cost_usd
FROM r GROUP BY model ORDER BY requests DESC, model
