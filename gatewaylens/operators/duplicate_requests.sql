SELECT request_id, CAST(COUNT(*) AS BIGINT) AS "rows",
       CAST(COUNT(DISTINCT cost_usd) AS BIGINT) AS distinct_costs,
       CAST(COUNT(DISTINCT ingest_date) AS BIGINT) AS days
FROM usage_requests WHERE request_id <> ''
GROUP BY request_id HAVING COUNT(*) >= 2
