WITH counts AS (
  SELECT session_id, COUNT(*) AS session_requests FROM usage_requests GROUP BY session_id
),
kept AS (
  SELECT DISTINCT session_id FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT AVG(c.session_requests) AS avg_session_requests
FROM counts c JOIN kept k ON c.session_id = k.session_id
