SELECT * FROM usage_requests
WHERE ingest_date BETWEEN (SELECT MAX(ingest_date) FROM usage_requests) - INTERVAL 30 DAY
                      AND (SELECT MAX(ingest_date) FROM usage_requests)
