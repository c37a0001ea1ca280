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
first_rows AS (SELECT session_id, turns, source FROM ranked WHERE rn = 1),
agg AS (
  SELECT session_id, CAST(COUNT(*) AS BIGINT) AS requests, CAST(SUM(CAST(cost_usd AS DECIMAL(38,18))) AS DOUBLE) AS total_cost,
         CAST(SUM(prompt_tokens) AS BIGINT) AS prompt_tokens,
         CAST(SUM(completion_tokens) AS BIGINT) AS completion_tokens,
         CAST(SUM(total_tokens) AS BIGINT) AS total_tokens
  FROM r GROUP BY session_id
),
full_counts AS (SELECT session_id, CAST(COUNT(*) AS BIGINT) AS session_requests FROM usage_requests GROUP BY session_id)
SELECT a.session_id, a.requests, c.session_requests, a.total_cost, a.prompt_tokens,
       a.completion_tokens, a.total_tokens, f.turns, f.source
FROM agg a JOIN full_counts c ON a.session_id = c.session_id
JOIN first_rows f ON a.session_id = f.session_id
