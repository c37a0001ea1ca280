WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
)
SELECT session_id, CAST(COUNT(*) AS BIGINT) AS requests, MIN(start_time) AS first_start, MAX(end_time) AS last_end,
       (epoch_us(MAX(end_time)) - epoch_us(MIN(start_time))) / CAST(1000000 AS DOUBLE) AS span_s
FROM r GROUP BY session_id
