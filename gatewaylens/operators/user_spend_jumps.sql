WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
daily AS (
  SELECT "user", date, SUM(CAST(cost_usd AS DECIMAL(38,18))) AS cost FROM r WHERE date IS NOT NULL GROUP BY "user", date
),
compared AS (
  SELECT d."user", d.date, CAST(ANY_VALUE(d.cost) AS DOUBLE) AS cost_usd,
         CAST(COALESCE(SUM(b.cost), 0) AS DOUBLE) / 7 AS usual_cost
  FROM daily d LEFT JOIN daily b ON b."user" = d."user" AND b.date BETWEEN d.date - 7 AND d.date - 1
  GROUP BY d."user", d.date
)
SELECT "user", date, cost_usd, usual_cost, CASE WHEN usual_cost <> 0 THEN cost_usd / usual_cost END AS ratio FROM compared
