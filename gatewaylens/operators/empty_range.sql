SELECT COUNT(*) = 0 AS is_empty FROM usage_requests
WHERE ingest_date BETWEEN DATE '2026-04-05' AND DATE '2026-04-30'
