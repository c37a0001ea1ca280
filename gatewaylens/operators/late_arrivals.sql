SELECT ingest_date, CAST(date_diff('day', date, ingest_date) AS INTEGER) AS days_late,
       CAST(COUNT(*) AS BIGINT) AS "rows"
FROM usage_requests
WHERE date_diff('day', date, ingest_date) >= 2
GROUP BY 1, 2
ORDER BY 1, 2
