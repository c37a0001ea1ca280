SELECT u.*, CAST(COUNT(*) OVER (PARTITION BY session_id) AS BIGINT) AS session_requests
FROM usage_requests u
