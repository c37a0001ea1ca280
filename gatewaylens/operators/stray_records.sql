SELECT ingest_date,
       CAST(COUNT(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_date,
       CAST(COUNT(*) FILTER (WHERE date < ingest_date) AS BIGINT) AS earlier,
       CAST(COUNT(*) FILTER (WHERE date > ingest_date) AS BIGINT) AS later
FROM usage_requests GROUP BY ingest_date
HAVING COUNT(*) FILTER (WHERE date IS NULL OR date <> ingest_date) > 0
