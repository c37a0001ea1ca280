WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
ranked AS (
  SELECT model, cache_hit, duration_s,
         ROW_NUMBER() OVER (PARTITION BY model, cache_hit ORDER BY duration_s) AS k,
         COUNT(*) OVER (PARTITION BY model, cache_hit) AS n
  FROM r WHERE duration_s IS NOT NULL
)
SELECT model, cache_hit, CAST(COUNT(*) AS BIGINT) AS requests,
       MIN(duration_s) FILTER (WHERE 100 * k >= 50 * n) AS p50_s,
       MIN(duration_s) FILTER (WHERE 100 * k >= 95 * n) AS p95_s,
       MIN(duration_s) FILTER (WHERE 100 * k >= 99 * n) AS p99_s,
       MAX(duration_s) AS max_s
FROM ranked GROUP BY model, cache_hit
