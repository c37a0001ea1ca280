WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT CAST(COUNT(*) AS BIGINT) AS requests FROM r
