WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY session_id
    ORDER BY ingest_date, start_time NULLS LAST, request_id, turns, source) AS rn
  FROM r
),
first_rows AS (SELECT session_id, turns, source FROM ranked WHERE rn = 1)
SELECT
  (SELECT CAST(COUNT(*) AS BIGINT) FROM r) AS requests,
  (SELECT CAST(COUNT(DISTINCT session_id) AS BIGINT) FROM r) AS sessions,
  (SELECT COALESCE(CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE), 0.0) FROM r) AS cost_usd,
  (SELECT CAST(COALESCE(SUM(total_tokens), 0) AS BIGINT) FROM r) AS total_tokens,
  (SELECT AVG(turns) FROM first_rows) AS avg_turns,
  (SELECT COUNT(*) FILTER (WHERE cache_hit) * CAST(100 AS DOUBLE) / NULLIF(COUNT(*), 0) FROM r) AS cache_hit_pct,
  (SELECT COALESCE(COALESCE(CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE), 0.0) / NULLIF(COUNT(DISTINCT session_id), 0), 0.0) FROM r) AS avg_session_cost
