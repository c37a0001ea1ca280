WITH counts AS (
  SELECT session_id, COUNT(*) AS x FROM usage_requests GROUP BY session_id
),
kept AS (
  SELECT c.x FROM counts c
  JOIN (SELECT DISTINCT session_id FROM usage_requests
        WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')) k
    ON c.session_id = k.session_id
),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM kept),
w AS (SELECT lo, CAST(GREATEST(CEIL((hi - lo + 1) / CAST(20 AS DOUBLE)), 1) AS BIGINT) AS width FROM b)
SELECT CAST(FLOOR((x - lo) / CAST(width AS DOUBLE)) AS INTEGER) AS bin,
       CAST(lo + FLOOR((x - lo) / CAST(width AS DOUBLE)) * width AS BIGINT) AS bin_lo,
       CAST(lo + FLOOR((x - lo) / CAST(width AS DOUBLE)) * width + width - 1 AS BIGINT) AS bin_hi,
       CAST(COUNT(*) AS BIGINT) AS sessions
FROM kept, w GROUP BY 1, 2, 3
