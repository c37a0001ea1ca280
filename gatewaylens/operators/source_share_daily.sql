WITH per_source AS (
  SELECT date, source, COUNT(*) AS requests, SUM(CAST(cost_usd AS DECIMAL(38,18))) AS cost
  FROM usage_requests WHERE date IS NOT NULL GROUP BY date, source
),
per_day AS (
  SELECT date, SUM(requests) AS requests, CAST(SUM(cost) AS DOUBLE) AS cost FROM per_source GROUP BY date
)
SELECT s.date, s.source, CAST(s.requests AS BIGINT) AS requests, CAST(s.cost AS DOUBLE) AS cost_usd,
       CAST(s.requests AS DOUBLE) * 100 / CAST(d.requests AS DOUBLE) AS request_pct,
       CASE WHEN d.cost = 0 THEN 0.0 ELSE CAST(s.cost AS DOUBLE) * 100 / d.cost END AS cost_pct
FROM per_source s JOIN per_day d ON s.date = d.date
