WITH runs AS (SELECT DISTINCT * FROM extract_runs),
days AS (
  SELECT CAST(d AS DATE) AS day
  FROM (SELECT MIN(run_day) AS lo, MAX(run_day) AS hi FROM runs) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
),
per_day AS (
  SELECT run_day, COUNT(*) AS runs,
         COUNT(*) FILTER (WHERE status = 'succeeded') AS succeeded,
         arg_max(status, (started_at, run_id)) AS last_status
  FROM runs GROUP BY run_day
)
SELECT d.day, CAST(COALESCE(p.runs, 0) AS BIGINT) AS runs, p.last_status
FROM days d LEFT JOIN per_day p ON d.day = p.run_day
WHERE COALESCE(p.succeeded, 0) = 0
