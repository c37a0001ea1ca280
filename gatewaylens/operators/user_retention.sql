WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
dated AS (SELECT "user", CAST(DATE_TRUNC('week', date) AS DATE) AS week FROM r WHERE date IS NOT NULL),
cohorts AS (SELECT "user", MIN(week) AS cohort_week FROM dated GROUP BY "user"),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM cohorts GROUP BY cohort_week)
SELECT c.cohort_week, CAST(DATE_DIFF('day', c.cohort_week, d.week) // 7 AS BIGINT) AS weeks_after,
       CAST(COUNT(DISTINCT d."user") AS BIGINT) AS users, CAST(ANY_VALUE(s.cohort_users) AS BIGINT) AS cohort_users,
       COUNT(DISTINCT d."user") * 100.0::DOUBLE / ANY_VALUE(s.cohort_users) AS retained_pct
FROM dated d JOIN cohorts c ON c."user" = d."user" JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY c.cohort_week, d.week
