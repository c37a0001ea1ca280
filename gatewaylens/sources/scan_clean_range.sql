SELECT * FROM usage_requests
WHERE ingest_date BETWEEN DATE '2026-03-30' AND DATE '2026-04-10'
