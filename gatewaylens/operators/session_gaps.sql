WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
ordered AS (
  SELECT start_time,
         LAG(end_time) OVER (PARTITION BY session_id
                             ORDER BY start_time NULLS FIRST, request_id NULLS FIRST, end_time NULLS FIRST) AS previous_end
  FROM r
  WHERE session_id <> '' AND start_time IS NOT NULL
),
gaps AS (
  SELECT (epoch_us(start_time) - epoch_us(previous_end)) / CAST(1000000 AS DOUBLE) AS gap_s
  FROM ordered WHERE previous_end IS NOT NULL
),
buckets AS (
  SELECT * FROM (VALUES
    (0, 'overlapping', NULL, 0.0), (1, 'under 1 s', 0.0, 1.0), (2, '1-10 s', 1.0, 10.0),
    (3, '10-60 s', 10.0, 60.0), (4, '1-5 min', 60.0, 300.0), (5, '5-30 min', 300.0, 1800.0),
    (6, '30 min-2 h', 1800.0, 7200.0), (7, 'over 2 h', 7200.0, NULL)
  ) AS t(bucket_order, bucket, lo_s, hi_s)
)
SELECT CAST(b.bucket_order AS INTEGER) AS bucket_order, b.bucket, CAST(b.lo_s AS DOUBLE) AS lo_s,
       CAST(b.hi_s AS DOUBLE) AS hi_s, CAST(COUNT(*) AS BIGINT) AS gaps
FROM gaps g JOIN buckets b
  ON (b.hi_s IS NULL OR g.gap_s < b.hi_s) AND (b.lo_s IS NULL OR g.gap_s >= b.lo_s)
GROUP BY 1, 2, 3, 4
ORDER BY 1
