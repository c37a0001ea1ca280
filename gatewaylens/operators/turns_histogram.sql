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
b AS (SELECT MIN(turns) AS lo, MAX(turns) AS hi FROM first_rows),
w AS (SELECT lo, CAST(GREATEST(CEIL((hi - lo + 1) / CAST(20 AS DOUBLE)), 1) AS BIGINT) AS width FROM b)
SELECT CAST(FLOOR((turns - lo) / CAST(width AS DOUBLE)) AS INTEGER) AS bin,
       CAST(lo + FLOOR((turns - lo) / CAST(width AS DOUBLE)) * width AS BIGINT) AS bin_lo,
       CAST(lo + FLOOR((turns - lo) / CAST(width AS DOUBLE)) * width + width - 1 AS BIGINT) AS bin_hi,
       CAST(COUNT(*) AS BIGINT) AS sessions
FROM first_rows, w GROUP BY 1, 2, 3
