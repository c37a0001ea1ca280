WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
spend AS (SELECT "user", CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS total_cost, CAST(COUNT(*) AS BIGINT) AS requests FROM r GROUP BY "user")
SELECT "user", requests, total_cost FROM spend ORDER BY requests DESC, "user" LIMIT 8
