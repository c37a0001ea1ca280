WITH r AS (
  SELECT * FROM usage_requests
  WHERE source IN ('Claude-Code', 'curl', 'python-script', 'unknown')
),
dated AS (SELECT "user", date FROM r WHERE date IS NOT NULL),
active AS (SELECT date, CAST(COUNT(DISTINCT "user") AS BIGINT) AS active_users FROM dated GROUP BY date),
first_seen AS (
  SELECT first_date AS date, CAST(COUNT(*) AS BIGINT) AS new_users
  FROM (SELECT "user", MIN(date) AS first_date FROM dated GROUP BY "user") GROUP BY first_date
)
SELECT a.date, a.active_users, CAST(COALESCE(f.new_users, 0) AS BIGINT) AS new_users
FROM active a LEFT JOIN first_seen f ON a.date = f.date
ORDER BY a.date
