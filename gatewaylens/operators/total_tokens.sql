WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT CAST(COALESCE(SUM(total_tokens), 0) AS BIGINT) AS total_tokens FROM r
