WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
t AS (SELECT cache_hit, CAST(ROUND(duration_s * 1000000) AS BIGINT) AS x FROM r WHERE duration_s IS NOT NULL),
b AS (SELECT MIN(x) AS lo, MAX(x) AS hi FROM t),
binned AS (
  SELECT cache_hit, CAST(LEAST(19, FLOOR((x - lo) * 20 / CAST(GREATEST(hi - lo, 1) AS DOUBLE))) AS INTEGER) AS bin, lo, hi
  FROM t, b
)
SELECT cache_hit, bin,
       (lo + bin * (hi - lo) / CAST(20 AS DOUBLE)) / CAST(1000000 AS DOUBLE) AS bin_lo,
       (lo + (bin + 1) * (hi - lo) / CAST(20 AS DOUBLE)) / CAST(1000000 AS DOUBLE) AS bin_hi,
       CAST(COUNT(*) AS BIGINT) AS requests
FROM binned GROUP BY cache_hit, bin, lo, hi
